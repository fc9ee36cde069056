"""Deterministic "one row per key" selection.

Every pick carries a full tie-break so the chosen row never depends on input
order or partitioning.  ``row_number() = 1`` lets Spark insert a partial
per-key limit before the shuffle, so a hot key is reduced map-side.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the first row under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str, *tie_breaks: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``time_col``; ties by greater tie-break columns."""
    order = [F.col(time_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_breaks]
    return first_per_key(df, keys, order)
