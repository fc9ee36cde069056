"""Connected components of renters linked through shared identifiers.

Links are never expanded to all pairs: every shared value becomes a hub that
the renters holding it attach to, giving a bipartite graph of renters and
values with as many edges as (renter, value) facts.  Labels (the smallest
renter id reachable) are propagated renter -> value -> renter with two
aggregates per round until nothing changes; every round is checkpointed to
the shared checkpoint folder to keep lineage short and survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.session import cut_lineage


def normalise(col):
    return F.upper(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def components(memberships: DataFrame, nodes: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``memberships`` has (id, key): node ``id`` holds value ``key``; nodes
    sharing a key are linked.  ``nodes`` has every node ``id``.
    """
    edges = memberships.filter(F.col("key").isNotNull()).select("id", "key").distinct()
    if checkpoint:
        edges = cut_lineage(edges)
    labels = edges.groupBy("id").agg(F.min("id").alias("label"))
    while True:
        key_label = edges.join(labels, "id").groupBy("key").agg(F.min("label").alias("key_label"))
        proposed = (edges.join(key_label, "key").groupBy("id").agg(F.min("key_label").alias("proposed")))
        updated = (labels.join(proposed, "id", "left")
                   .select("id", F.least("label", F.coalesce("proposed", "label")).alias("label"),
                           (F.col("proposed") < F.col("label")).alias("_changed")))
        if checkpoint:
            updated = cut_lineage(updated)
        changed = updated.filter(F.col("_changed")).limit(1).count()
        labels = updated.select("id", "label")
        if not changed:
            break
    all_nodes = nodes.select("id").distinct()
    labelled = all_nodes.join(labels, "id", "left").withColumn("cluster_id", F.coalesce("label", "id"))
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")


def identity_clusters(renters: DataFrame, orders: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Clusters of renters sharing an id number, a mobile, or a mobile used on another's order."""
    card = renters.select("id", F.concat(F.lit("c:"), normalise(F.col("id_card_num"))).alias("key"),
                          normalise(F.col("id_card_num")).alias("_v"))
    mobile = renters.select("id", F.concat(F.lit("m:"), normalise(F.col("mobile"))).alias("key"),
                            normalise(F.col("mobile")).alias("_v"))
    used = orders.select(F.col("user_id").alias("id"),
                         F.concat(F.lit("m:"), normalise(F.col("user_mobile"))).alias("key"),
                         normalise(F.col("user_mobile")).alias("_v"))
    known = renters.select("id")
    valid = F.col("_v").isNotNull() & (F.col("_v") != "")
    mobile = mobile.filter(valid)
    # A mobile used on an order links its renter only to renters holding that mobile,
    # so it joins the hub of a renter's mobile and never forms a hub of its own.
    used = (used.filter(valid).join(known, "id", "left_semi")
            .join(mobile.select("key").distinct(), "key", "left_semi"))
    members = card.filter(valid).unionByName(mobile).unionByName(used).select("id", "key")
    return components(members, known, checkpoint)
