"""Jobs over the consumer's commit log (``consumer_offsets``) and the log's ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from apsis.sources.tables import read_table
from apsis.sources.topic import resume_points


def consumer_lag_by_partition(spark: SparkSession, base: str,
                              checkpoint: str = "neo_records_stream") -> DataFrame:
    """How far a checkpoint's commits trail the end of each topic partition."""
    ends = (read_table(spark, base, "neo_messages").groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("log_end")))
    points = resume_points(read_table(spark, base, "consumer_offsets"), checkpoint)
    joined = ends.join(points, ["topic", "partition"], "left")
    committed = F.coalesce("resume_offset", F.lit(0)).cast("bigint")
    return joined.select("topic", "partition", "log_end", committed.alias("committed"),
                         (F.col("log_end") - committed).alias("lag"), "last_commit_at")


def commit_log_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Per checkpoint and partition: commits, gaps, overlaps and empty ranges.

    Adjacent pairs come from ``lag`` over each partition's commits; a
    partition's commits are the consumer's batches, not its messages, so the
    window partitions stay small however large the topic grows.
    """
    commits = read_table(spark, base, "consumer_offsets")
    part = ["checkpoint", "topic", "partition"]
    order = Window.partitionBy(*part).orderBy("start_offset", "end_offset", "batch_id")
    paired = commits.withColumn("_prev_end", F.lag("end_offset").over(order))
    return paired.groupBy(*part).agg(
        F.count(F.lit(1)).alias("commits"), F.min("start_offset").alias("first_start"),
        F.max("end_offset").alias("last_end"),
        F.count_if(F.col("start_offset") > F.col("_prev_end")).alias("gaps"),
        F.count_if(F.col("start_offset") < F.col("_prev_end")).alias("overlaps"),
        F.count_if(F.col("end_offset") <= F.col("start_offset")).alias("empty_ranges"))
