"""Sessions from event logs and ordered conversation histories.

A session ends after more than ``gap`` seconds without an event.  No two
events inside one stretch of at most ``gap`` seconds can be further apart, so
each (user, stretch) bucket lies inside a single session: events are first
combined per bucket by an ordinary aggregate (map-side, so a very active user
is reduced before the shuffle), and only these fragments are ordered and merged
by a window.  Stretches are clock hours unless the gap is shorter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hour_fragments(events: DataFrame, user: str = "user_id", ts: str = "ts", kind: str = "event_type",
                   seconds: int = 3600) -> DataFrame:
    """Per (user, clock hour or shorter stretch of ``seconds``): first and last time, event count and distinct kinds."""
    stretch = F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts).cast("timestamp")) / seconds) * seconds)
    valid = events.filter(F.col(user).isNotNull() & F.col(ts).isNotNull())
    return valid.groupBy(F.col(user).alias("user_id"), stretch.alias("hour")).agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), F.count(F.lit(1)).alias("events"),
        F.collect_set(kind).alias("kinds"))


def merge_fragments(fragments: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Chain fragments of one user into sessions: a new session starts after a gap > ``gap_seconds``."""
    w = Window.partitionBy("user_id").orderBy("first_ts")
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    prev_end = F.lag("last_ts").over(w)
    starts = fragments.withColumn("_new", F.when(prev_end.isNull() | ((F.col("first_ts") - prev_end) > gap), 1)
                                  .otherwise(0))
    numbered = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "_sid").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
        F.sum("events").alias("events"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("kinds")))).alias("event_types")).drop("_sid")


def sessionize(events: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Sessions per user: start, end, event count and sorted distinct event types.  The gap is one second or more."""
    if gap_seconds < 1:
        raise ValueError("gap_seconds must be 1 or more")
    return merge_fragments(hour_fragments(events, seconds=min(gap_seconds, 3600)), gap_seconds)


def session_history(turns: DataFrame) -> DataFrame:
    """Per conversation: messages sorted by (turn, role, text), the last speaker and the turn count."""
    g = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("messages"),
        F.count(F.lit(1)).alias("turns"))
    return g.select("conv_id", "messages", F.element_at("messages", -1).getField("role").alias("last_role"), "turns")
