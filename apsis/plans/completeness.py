"""Where approaches get lost on their way from the feed to the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from apsis.operators.feed import feed_objects
from apsis.operators.messages import inspect_messages
from apsis.plans.fetches import landed_fetches
from apsis.schemas import NATURAL_KEY, VALID
from apsis.sources.tables import read_for_parsing, read_table
from apsis.sources.topic import resume_points

FETCHED, PUBLISHED, CONSUMED, STORED = 1, 2, 4, 8


def stages_reached(keys: DataFrame) -> DataFrame:
    """One row per approach with ``stages``, the bits of all stages that it was seen at.

    Bits merge in any order and any number of times, map-side first, so repeated
    messages of a busy object shrink to one row before the shuffle.
    """
    return keys.groupBy(*NATURAL_KEY).agg(F.bit_or("stages").alias("stages"))


def counts_by_date(reached: DataFrame) -> DataFrame:
    """Per date: approaches at each stage, and those that the next stage misses."""
    def at(bits: int, missing: int = 0):
        return F.count_if(F.col("stages").bitwiseAND(bits | missing) == bits)

    return reached.groupBy("date").agg(
        at(FETCHED).alias("fetched"), at(PUBLISHED).alias("published"), at(CONSUMED).alias("consumed"),
        at(STORED).alias("stored"), at(FETCHED, PUBLISHED).alias("unpublished"),
        at(CONSUMED, STORED).alias("unstored"))


def ingest_completeness_by_date(spark: SparkSession, base: str, checkpoint: str = "neo_records_stream") -> DataFrame:
    """How many approaches of each date were fetched, published, consumed and stored."""
    fetched = feed_objects(landed_fetches(spark, base)).where(F.col("reason") == VALID).select(
        *NATURAL_KEY, F.lit(FETCHED).alias("stages"))
    # One row per topic partition.
    read_up_to = F.broadcast(resume_points(read_table(spark, base, "consumer_offsets"), checkpoint)
                             .select("topic", "partition", "resume_offset"))
    consumed = F.coalesce(F.col("offset") < F.col("resume_offset"), F.lit(False))
    published = (inspect_messages(read_for_parsing(spark, base, "neo_messages")).where(F.col("reason") == VALID)
                 .join(read_up_to, ["topic", "partition"], "left")
                 .select(*NATURAL_KEY, F.when(consumed, PUBLISHED | CONSUMED).otherwise(PUBLISHED).alias("stages")))
    stored = read_table(spark, base, "neo_records").dropna(subset=NATURAL_KEY).select(
        *NATURAL_KEY, F.lit(STORED).alias("stages"))
    return counts_by_date(stages_reached(fetched.unionByName(published).unionByName(stored)))
