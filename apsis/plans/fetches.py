"""First and repeated fetches of each run, as attempts with a status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from apsis.functions.json_values import string_at
from apsis.operators.common import with_json_object
from apsis.operators.feed import explode_dates, with_fetch_status
from apsis.session import job_dir
from apsis.sinks.files import write_parquet
from apsis.sources.tables import read_for_parsing, read_table

ATTEMPT = ["run_id", "attempt", "fetched_at", "source", "fetch_id"]


def landed_fetches(spark: SparkSession, base: str) -> DataFrame:
    """First fetches (attempt 1, source 0) and repeated ones (source 1), copies included.

    ``response_id`` is unique over both sources: repeated fetches have negative ones.
    """
    first = read_for_parsing(spark, base, "feed_responses").select(
        "run_id", F.lit(1).alias("attempt"), "fetched_at", F.lit(0).alias("source"),
        F.col("response_id").alias("fetch_id"), "response_id", "window_start", "window_end", "http_status", "body")
    again = read_for_parsing(spark, base, "feed_retries").select(
        "run_id", "attempt", "fetched_at", F.lit(1).alias("source"), F.col("retry_id").alias("fetch_id"),
        (-1 - F.col("retry_id")).alias("response_id"), "window_start", "window_end", "http_status", "body")
    return first.unionByName(again)


def attempts(fetches: DataFrame) -> DataFrame:
    """One row per attempt: ``ATTEMPT`` and whether it was successful."""
    return with_fetch_status(fetches).select(*ATTEMPT, (F.col("status") == "ok").alias("ok")).distinct()


def feed_response_latency(spark: SparkSession, base: str) -> DataFrame:
    """How long each run waited for its first successful fetch, and in how many attempts."""
    per_run = attempts(landed_fetches(spark, base)).groupBy("run_id").agg(
        F.max("attempt").alias("attempts"), F.count_if(~F.col("ok")).alias("failed_fetches"),
        F.min(F.when(F.col("ok"), F.struct("attempt", "fetched_at"))).alias("first"))
    seconds = (F.unix_micros("first.fetched_at") - F.unix_micros("logical_date")) / F.lit(1_000_000)
    return read_table(spark, base, "run_requests").join(per_run, "run_id", "left").select(
        "run_id", F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
        F.coalesce("failed_fetches", F.lit(0)).cast("bigint").alias("failed_fetches"),
        F.col("first.attempt").alias("success_attempt"), F.col("first.fetched_at").alias("succeeded_at"),
        seconds.cast("double").alias("latency_seconds"))


def listings(fetches: DataFrame) -> DataFrame:
    """(date, fetched_at, object_id, name) for each object that an ok fetch lists under a date.

    A date without any object gives one row without an object.
    """
    objects = explode_dates(with_fetch_status(fetches)).select(
        "date", "fetched_at", F.explode_outer("_objects").alias("_object_text"))
    return with_json_object(objects, F.col("_object_text"), "_v").select(
        "date", "fetched_at", string_at(F.col("_v"), "$.id").alias("object_id"),
        string_at(F.col("_v"), "$.name").alias("name")).distinct()


def dropped_listings(listed: DataFrame) -> DataFrame:
    """Objects that the latest fetch covering their date no longer lists there.

    Each fetch of a date knows the next one, so the fetch that dropped an object is
    found by the time of its last listing.  Only fetch times are put in order, not objects.
    """
    order = Window.partitionBy("date").orderBy("fetched_at")
    covering = listed.select("date", "fetched_at").distinct().select(
        "date", F.col("fetched_at").alias("last_listed"), F.lead("fetched_at").over(order).alias("dropped_at"))
    seen = listed.where(F.col("object_id").isNotNull()).groupBy("date", "object_id").agg(
        F.min("fetched_at").alias("first_listed"), F.max(F.struct("fetched_at", "name")).alias("last"))
    return (seen.select("date", "object_id", "last.name", "first_listed", F.col("last.fetched_at").alias("last_listed"))
            .join(covering.where(F.col("dropped_at").isNotNull()), ["date", "last_listed"])
            .select("date", "object_id", "name", "first_listed", "last_listed", "dropped_at"))


def withdrawn_approaches(spark: SparkSession, base: str) -> DataFrame:
    """Approaches that earlier fetches listed but the feed has since dropped."""
    return dropped_listings(write_parquet(listings(landed_fetches(spark, base)), job_dir(spark, "listings")))
