"""Current approaches: one row per natural key, taken from its latest message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from apsis.functions.ids import stable_id
from apsis.schemas import MEASURES, NATURAL_KEY, RECORD_COLUMNS


def latest_per_key(valid: DataFrame) -> DataFrame:
    """Keep one record per (date, name, close_approach_date).

    ``valid`` holds one row per valid message with timestamp, partition,
    offset and the eight record fields.  The current values come from the
    message with the latest timestamp, then highest partition, then highest
    offset; ``copies`` counts the messages and first/last_published bound
    their timestamps.  All aggregates combine map-side, so an object that
    fills a third of the topic is reduced before it is shuffled.
    """
    order = F.struct("timestamp", "partition", "offset")
    grouped = valid.groupBy(*NATURAL_KEY).agg(
        F.max_by(F.struct(*MEASURES), order).alias("_latest"),
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_published"),
        F.max("timestamp").alias("last_published"))
    return grouped.select(
        stable_id(*[F.col(c) for c in NATURAL_KEY]).alias("id"),
        *[F.col("_latest." + c).alias(c) if c in MEASURES else F.col(c)
          for c in RECORD_COLUMNS if c != "id"],
        "copies", "first_published", "last_published")


def size_band(diameter_max_km: Column) -> Column:
    """Size band of the estimated maximum diameter in km."""
    return (F.when(diameter_max_km < 0.05, F.lit("small"))
            .when(diameter_max_km < 0.14, F.lit("medium"))
            .when(diameter_max_km < 1, F.lit("large"))
            .when(diameter_max_km >= 1, F.lit("very_large")))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    salt_buckets: int = 64, salt_on: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a 1-based ``rank``.

    Two levels keep a hot group from landing in one task: rows are first
    ranked within (group, salt) buckets, spread by a hash of ``salt_on``;
    only each bucket's top ``k`` reach the final per-group ranking.  ``order``
    must make ranks unique for the result to be deterministic.
    """
    salt_cols = [F.col(c) for c in (salt_on or df.columns)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = (salted.withColumn("_r", F.row_number().over(first))
                  .where(F.col("_r") <= k).drop("_r", "_salt"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (candidates.withColumn("rank", F.row_number().over(final))
            .where(F.col("rank") <= k))
