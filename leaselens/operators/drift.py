"""Population stability index between bucketed samples.

PSI = sum over buckets of (a - e) * ln(a / e), where e and a are each bucket's
share of the expected and actual rows.  A bucket whose share is 0 on either
side adds 0, so only buckets present on both sides need to meet: the two
share tables are joined on (feature, bucket), never expanded to a grid.
"""

from __future__ import annotations

import functools
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_shares(sample: DataFrame, keys: Sequence[str], bucket: str = "bucket") -> DataFrame:
    """Share of each bucket within its group of ``keys``."""
    counts = sample.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy(*keys))
    return counts.select(*keys, bucket, (F.col("_n") / total).alias("share"))


def psi_terms(expected: DataFrame, actual: DataFrame, on: Sequence[str]) -> DataFrame:
    """Per matched bucket, (a - e) * ln(a / e) from two share tables matched on ``on``, where NULL matches NULL."""
    e = expected.select(*[F.col(c).alias(f"_e_{c}") for c in on], F.col("share").alias("_e"))
    a = actual.withColumnRenamed("share", "_a")
    term = F.when((F.col("_a") > 0) & (F.col("_e") > 0),
                  (F.col("_a") - F.col("_e")) * F.log(F.col("_a") / F.col("_e"))).otherwise(F.lit(0.0))
    same = functools.reduce(Column.__and__, [F.col(f"_e_{c}").eqNullSafe(F.col(c)) for c in on])
    return a.join(e, same).withColumn("term", term).drop("_e", *[f"_e_{c}" for c in on])


def psi(expected: DataFrame, actual: DataFrame, feature: str = "feature", bucket: str = "bucket") -> DataFrame:
    """PSI per feature between two bucketed samples of rows (feature, bucket)."""
    e = bucket_shares(expected, [feature], bucket)
    a = bucket_shares(actual, [feature], bucket)
    sums = psi_terms(e, a, [feature, bucket]).groupBy(feature).agg(F.sum("term").alias("psi"))
    unmatched = expected.select(feature).union(actual.select(feature)).distinct().withColumn("psi", F.lit(0.0))
    return sums.union(unmatched).groupBy(feature).agg(F.sum("psi").alias("psi"))


def psi_against_baseline(sample: DataFrame, period: str, baseline, bucket: str = "bucket") -> DataFrame:
    """PSI of every period's bucket shares against the shares of the ``baseline`` period."""
    shares = bucket_shares(sample, [period], bucket)
    base = shares.filter(F.col(period) == baseline).select(bucket, "share")
    terms = psi_terms(base, shares, [bucket])
    sums = terms.groupBy(period).agg(F.sum("term").alias("psi"))
    periods = sample.groupBy(period).agg(F.count(F.lit(1)).alias("rows"))
    return periods.join(sums, period, "left").select(period, "rows", F.coalesce("psi", F.lit(0.0)).alias("psi"))
