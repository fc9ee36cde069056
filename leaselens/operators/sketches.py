"""Approximate distinct counts and frequent items for dashboards over long histories."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, rsd: float = 0.01,
                    out: str = "approx_distinct") -> DataFrame:
    """HyperLogLog++ distinct count of non-NULL ``value`` per group (relative std. error ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(out))


def frequent_items(items: DataFrame, item: str, min_share: float = 0.01) -> DataFrame:
    """Items whose count exceeds ``min_share`` of all occurrences, with their counts.

    The count is an ordinary partial aggregate, so a dominant item is combined
    map-side; the counts are exact, which meets any error bound.
    """
    counts = items.groupBy(item).agg(F.count(F.lit(1)).alias("estimate"))
    total = items.count()
    return counts.filter(F.col("estimate") > F.lit(min_share * total))
