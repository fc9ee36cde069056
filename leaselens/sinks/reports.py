"""Report datasets on shared storage.

Exports are folders ``<root>/<report>/run_date=<date>``; rewriting a run date
replaces only that folder (dynamic partition overwrite), so reruns never
double rows and other dates stay untouched.  A running daily report
keeps every refresh in a folder of its own.  A refresh counts once a record of
the dates it covers is added, which is a single file and the last step, so a
stopped run leaves every date as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _dynamic(writer):
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def export_report(report: DataFrame, root: str, name: str, run_date: str, fmt: str = "parquet") -> str:
    """Write ``report`` under ``root/name/run_date=...`` and return the folder of the report."""
    path = f"{root.rstrip('/')}/{name}"
    dated = report.withColumn("run_date", F.lit(run_date))
    _dynamic(dated.write.partitionBy("run_date")).format(fmt).save(path)
    return path


def read_export(spark: SparkSession, path: str, run_date: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Rows of one run date of an exported report, without the partition column.

    Pass the report's ``schema`` so an export with no rows reads back as empty.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        # A new schema: ``add`` would change the caller's (cached) DataFrame schema in place.
        reader = reader.schema(StructType(list(schema.fields) + [StructField("run_date", StringType())]))
    return reader.load(path).filter(F.col("run_date") == run_date).drop("run_date")


def upsert_daily(spark: SparkSession, compute: Callable[[dt.date, dt.date], DataFrame], path: str,
                 as_of: dt.date, trailing_days: int = 7, date_col: str = "order_date") -> None:
    """Recompute the dates in (as_of - trailing_days, as_of] and replace just those dates.

    ``compute(first, last)`` returns the report rows for dates in [first, last].
    Older dates keep the rows last written; later dates are never written.
    """
    first = as_of - dt.timedelta(days=trailing_days - 1)
    refresh = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    rows = compute(first, as_of).filter(F.col(date_col).between(F.lit(first), F.lit(as_of)))
    rows.write.parquet(f"{path}/rows/refresh={refresh}")
    covered = spark.createDataFrame([(refresh, first, as_of)], "refresh string, first date, last date")
    covered.coalesce(1).write.mode("append").parquet(f"{path}/refreshes")


def read_daily(spark: SparkSession, path: str, date_col: str = "order_date") -> DataFrame:
    """The report's rows, each date from the newest finished refresh that covers it."""
    dates = spark.read.parquet(f"{path}/refreshes").select("refresh", F.explode(F.sequence("first", "last")).alias(date_col))
    newest = dates.groupBy(date_col).agg(F.max("refresh").alias("refresh"))
    return spark.read.parquet(f"{path}/rows").join(newest, [date_col, "refresh"], "left_semi").drop("refresh")
