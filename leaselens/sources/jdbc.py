"""Relational sources: a partitioned JDBC read of a table or a query."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, user: Optional[str] = None,
              password: Optional[str] = None, partition_column: Optional[str] = None,
              lower_bound: Optional[int] = None, upper_bound: Optional[int] = None,
              num_partitions: int = 8, fetch_size: int = 10000, driver: Optional[str] = None) -> DataFrame:
    """Read ``table`` (a name or a parenthesised subquery with an alias) over JDBC.

    With a numeric ``partition_column`` and bounds, the read is split into
    ``num_partitions`` range queries that run on the executors in parallel.
    Credentials come from the caller, never from code.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    if user is not None:
        reader = reader.option("user", user)
    if password is not None:
        reader = reader.option("password", password)
    if driver:
        reader = reader.option("driver", driver)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()
