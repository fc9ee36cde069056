"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.session import cut_lineage


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node of ``a`` with its neighbours ``b`` and the smallest node among them and itself."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return links.join(smallest, "a")


def _all_settled(links: DataFrame) -> bool:
    """Whether every node hangs directly below the smallest one of its component."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg((F.sum("below") + F.max("above")).alias("roles")).where("roles > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of the links ``a``-``b``.

    Alternates two steps until all nodes hang below their root: every node hangs its larger neighbours below the
    smallest one around it, then its smaller neighbours and itself.  That takes a number of rounds that grows with
    the logarithm of the graph, whatever the length of its chains.  Minima are combined before they are shuffled,
    so a node with very many links is no burden on one task.
    """
    links = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _all_settled(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _to_smallest(large.union(links.groupBy("a").agg(F.min("b").alias("b"))))
        below = F.explode(F.array("a", "b")).alias("a")
        links = cut_lineage(small.select(below, F.col("low").alias("b")).where("a != b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
