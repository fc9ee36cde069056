"""Latest state of every order, kept in a table that versions are merged into as they stream in.

Each micro-batch is merged into the buckets of its ids only: of the stored row and the new ones, the version with the
greatest ``update_time`` stays, so a late older version never replaces a newer one.  The number of the batch is the version
of the table it publishes, so a batch that is replayed after a stop is merged once.

The ids of any file lie in nearly all buckets, so a merge costs as much as the whole table.  All files that are waiting are
therefore merged as one batch; merged one by one, they would rewrite the table once for every file.
"""

from __future__ import annotations

from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession

from leaselens.operators.orders import latest_orders
from leaselens.sinks.keyed import KeyedTable
from leaselens.sources.tables import SCHEMAS


def parquet_stream(spark: SparkSession, source, table: str, max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Stream the Parquet files of ``source``: a folder, or (folder, file-name filter).  Without a limit, a batch has all that wait."""
    folder, name_filter = source if isinstance(source, tuple) else (source, None)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(folder)


def state_table(spark: SparkSession, target: str) -> KeyedTable:
    return KeyedTable(spark, target, ["id"])


def run_latest_state(spark: SparkSession, source, target: str, checkpoint: str,
                     on_batch: Optional[Callable[[int], None]] = None) -> None:
    """Drain the stream of versions at ``source`` into the table at ``target``.

    ``on_batch(number)`` runs after a batch is merged, for derived tables.  It runs again if the batch is replayed.
    """
    table = state_table(spark, target)

    def handle(batch: DataFrame, number: int) -> None:
        table.merge(batch, number, latest_orders)
        if on_batch is not None:
            on_batch(number)

    query = (parquet_stream(spark, source, "rental_orders").writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_state(spark: SparkSession, target: str) -> DataFrame:
    """The latest version of each order; no rows if nothing has been stored."""
    stored = state_table(spark, target).read()
    return spark.createDataFrame([], SCHEMAS["rental_orders"]) if stored is None else stored
