"""Keyed bulk loads into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def append_new_keys(spark: SparkSession, rows: DataFrame, path: str, key: str = "id",
                    load_time_col: str = "created_at") -> None:
    """Create the table at ``path`` if absent and append only rows whose key is not stored yet.

    The load time is stamped once per load; a rerun over the same input adds nothing.
    """
    stamped = rows.withColumn(load_time_col, F.localtimestamp())
    if _exists(spark, path):
        stored = spark.read.parquet(path).select(key)
        fresh = stamped.join(stored, key, "left_anti")
        fresh.write.mode("append").parquet(path)
    else:
        stamped.write.mode("error").parquet(path)
