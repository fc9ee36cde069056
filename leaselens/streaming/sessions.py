"""Sessions of an event stream.

Each micro-batch is reduced to hourly fragments per user and written under
its batch id (a replayed batch rewrites the same folder).  Sessions are the
merge of all fragments, which equals the batch sessions of every event
received, late events included; the stored fragments are the job's state, so
it is bounded by users x active hours rather than by events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.operators.sessions import hour_fragments, merge_fragments
from leaselens.streaming.order_state import parquet_stream


def run_session_fragments(spark: SparkSession, source, fragments_path: str, checkpoint: str,
                          max_files_per_trigger: int = 1) -> None:
    stream = parquet_stream(spark, source, "events", max_files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        (hour_fragments(batch).withColumn("batch", F.lit(epoch))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(fragments_path))

    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def sessions_from_fragments(spark: SparkSession, fragments_path: str, gap_seconds: int = 3600) -> DataFrame:
    """Sessions from stored hourly fragments, for gaps of an hour or more."""
    if gap_seconds < 3600:
        raise ValueError("hourly fragments need a gap of 3600 seconds or more")
    frags = spark.read.parquet(fragments_path)
    combined = frags.groupBy("user_id", "hour").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("events").alias("events"),
        F.array_distinct(F.flatten(F.collect_list("kinds"))).alias("kinds"))
    return merge_fragments(combined, gap_seconds)
