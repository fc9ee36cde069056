"""Backward as-of join that tolerates hot keys.

For every left row, the right row of the same key with the greatest time
strictly before the left time (ties by greater ``seq``).  A plain equi-join on
the key would pair every left row with every right row of a hot key, and one
window over the key would put a hot key in one task.  Instead:

1. Left and right rows are unioned and shuffled once, by key and time bucket
   together.  Within a bucket they are sorted by time, with left rows first at
   equal times, and each row takes the last right row so far.  A bucket holds
   one key's rows of one day by default, so even a key holding a third of all
   rows is split finely.
2. The same shuffled rows give the latest right row of each bucket.  Only
   these, at most one per key and active day, are shuffled by the key alone,
   where a window carries the latest earlier bucket to the buckets whose left
   rows may have found nothing.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest_before(left: DataFrame, right: DataFrame, left_key: str, left_time: str, right_key: str,
                       right_time: str, right_seq: str, payload: Sequence[str], left_id: str,
                       bucket: str = "day") -> DataFrame:
    """Return ``left`` with ``match`` = struct(time, seq, *payload) of the chosen right row, or NULL.

    ``bucket`` is the ``date_trunc`` unit of the time buckets.
    """
    keyed_left = left.select(left_id, F.col(left_key).alias("_k"), F.col(left_time).alias("_t"))
    keyed_right = right.select(F.col(right_key).alias("_k"), F.col(right_time).alias("_t"),
                               F.struct(right_time, right_seq, *payload).alias("_m"))
    # Both sides are filtered on the bucket itself: then Spark needs no further filter for the join below, and steps 1
    # and 2 read the same shuffled rows.
    left_rows, right_rows = (df.withColumn("_d", F.date_trunc(bucket, "_t")).filter(F.col("_k").isNotNull() & F.col("_d").isNotNull())
                             for df in (keyed_left, keyed_right))

    # 1. same-bucket candidates; left rows have no _m, so they come before right rows of the same time
    w_bucket = Window.partitionBy("_k", "_d").orderBy("_t", "_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (left_rows.unionByName(right_rows, allowMissingColumns=True)
            .select(left_id, "_k", "_d", F.last("_m", ignorenulls=True).over(w_bucket).alias("_same")))
    same_bucket = rows.filter(F.col(left_id).isNotNull())

    # 2. latest row of earlier buckets
    buckets = rows.groupBy("_k", "_d").agg(F.max("_same").alias("_latest"), F.count(left_id).alias("_probes"))
    w_key = Window.partitionBy("_k").orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (buckets.withColumn("_prev", F.last("_latest", ignorenulls=True).over(w_key))
               .filter(F.col("_probes") > 0).select("_k", "_d", "_prev"))

    chosen = (earlier.join(same_bucket, ["_k", "_d"], "right")
              .select(left_id, F.coalesce("_same", "_prev").alias("match")))
    return left.join(chosen, left_id, "left")
