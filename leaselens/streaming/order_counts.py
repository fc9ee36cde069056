"""Daily order and shipped counts per channel, kept current as versions stream in.

A batch changes the counts by the orders in the buckets it rewrote, less the orders that were there before.  Those
changes are added to the stored counts in place.  A late version moves its order between days, and a repeated row
changes nothing.  A batch that is replayed after a stop finds its counts published, or works out the same changes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.config import FULFILLED_STATUSES
from leaselens.operators.orders import with_channel
from leaselens.sinks.keyed import KeyedTable
from leaselens.streaming.order_state import run_latest_state, state_table


def _counted(orders: DataFrame, sign: int) -> DataFrame:
    shipped = F.coalesce(F.col("status").isin(list(FULFILLED_STATUSES)), F.lit(False))
    return with_channel(orders).select(F.to_date("create_time").alias("order_date"), "channel", F.lit(sign).cast("long").alias("orders"),
                                       (shipped.cast("long") * sign).alias("shipped"))


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("order_date", "channel").agg(F.sum("orders").alias("orders"), F.sum("shipped").alias("shipped"))


def counts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["order_date", "channel"], buckets=4)


def store_changes(state: KeyedTable, counts: KeyedTable, number: int) -> None:
    """Add to ``counts`` what batch ``number`` changed in ``state``."""
    before, after = state.folders(number - 1), state.folders(number)
    changed = [b for b in after if after[b] != before.get(b)]
    if not changed:
        return
    changes = _counted(state.read_folders(after[b] for b in changed), 1)
    replaced = state.read_folders(before[b] for b in changed if b in before)
    if replaced is not None:
        changes = changes.union(_counted(replaced, -1))
    counts.merge(_summed(changes).filter("orders != 0 or shipped != 0"), number, _summed)


def run_order_counts(spark: SparkSession, source, state_path: str, counts_path: str, checkpoint: str) -> None:
    state, counts = state_table(spark, state_path), counts_table(spark, counts_path)
    run_latest_state(spark, source, state_path, checkpoint, on_batch=lambda number: store_changes(state, counts, number))


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Days and channels with orders; no rows if nothing has been stored."""
    stored = counts_table(spark, counts_path).read()
    if stored is None:
        return spark.createDataFrame([], "order_date date, channel string, orders long, shipped long")
    return stored.filter(F.col("orders") > 0)
