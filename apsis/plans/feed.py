"""Jobs over landed feed responses (``feed_responses``) and run requests.

Identical landed rows are one response.  Each job projects what it needs
from the unnested objects first and removes copies on those narrow rows, so
the shuffle carries small fields, never whole response bodies.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from apsis.functions.ids import stable_id
from apsis.functions.json_values import string_at
from apsis.functions.text import finite_decimal, to_float, utc_date
from apsis.operators.feed import explode_dates, explode_objects, feed_objects, with_fetch_status
from apsis.operators.common import with_json_object
from apsis.schemas import DEFAULT_LOOKBACK_DAYS, NATURAL_KEY, VALID
from apsis.session import job_dir
from apsis.sinks.files import write_parquet
from apsis.sinks.store import RecordStore
from apsis.sinks.topic import encode_json, producer_message, write_topic
from apsis.sources.feed_fetch import HttpFeed, fetch_windows, landed_windows
from apsis.sources.tables import read_for_parsing, read_table

FLAT_OBJECT = ["response_id", "date", "position", "name", "diameter_min", "diameter_max",
               "hazardous", "approach_count", "close_approach_date", "velocity_text",
               "distance_text"]


def _responses(spark: SparkSession, base: str) -> DataFrame:
    return read_for_parsing(spark, base, "feed_responses")


def fetch_status(responses: DataFrame) -> DataFrame:
    """One row per response with its status, date count and object count."""
    checked = with_fetch_status(responses)
    ok = F.col("status") == "ok"
    counts = F.aggregate(F.map_values("_neo"), F.lit(0).cast("bigint"),
                         lambda acc, t: acc + F.coalesce(
                             F.array_size(F.from_json(t, "array<string>")), F.lit(0)))
    return checked.select(
        "response_id", "run_id", "window_start", "window_end", "status",
        F.when(ok, F.size(F.map_keys("_neo"))).otherwise(F.lit(0)).cast("int").alias("date_count"),
        F.when(ok, counts).otherwise(F.lit(0)).cast("bigint").alias("object_count")).distinct()


def feed_fetch_status(spark: SparkSession, base: str) -> DataFrame:
    """Every landed fetch with its status, so failed windows are visible."""
    return fetch_status(_responses(spark, base))


def explode_feed_dates(spark: SparkSession, base: str) -> DataFrame:
    """Object count per (response, date key) of every ok response."""
    entries = explode_dates(with_fetch_status(_responses(spark, base))).select(
        "response_id", "_entry", "date",
        F.coalesce(F.array_size("_objects"), F.lit(0)).cast("bigint").alias("n")).distinct()
    return entries.groupBy("response_id", "date").agg(F.sum("n").alias("object_count"))


def flat_objects(responses: DataFrame) -> DataFrame:
    """Flattened objects of ok responses, copies of responses removed."""
    return feed_objects(responses).select(*FLAT_OBJECT, "_entry", "object_id", "run_id", "fetched_at",
                                          "reason").distinct()


def flatten_feed_objects(spark: SparkSession, base: str) -> DataFrame:
    """Every object of every ok response, valid or not, with nulls kept."""
    objects = feed_objects(_responses(spark, base))
    return objects.select(*FLAT_OBJECT, "_entry").distinct().select(
        "response_id", "date", F.col("position").cast("int").alias("position"), *FLAT_OBJECT[3:7],
        F.col("approach_count").cast("int").alias("approach_count"), *FLAT_OBJECT[8:])


def listed_approaches(responses: DataFrame, *keep: str) -> DataFrame:
    """Every close approach of every object of ok responses, copies of responses removed.

    Besides the columns of ``explode_close_approaches`` it has those of the response in ``keep``.
    """
    objects = explode_objects(explode_dates(with_fetch_status(responses))).select(
        "response_id", *keep, "date", "_entry", "position", "_object_text")
    parsed = with_json_object(objects, F.col("_object_text"), "_v")
    approaches = parsed.select(
        "response_id", *keep, "date", "_entry", "position", string_at(F.col("_v"), "$.id").alias("object_id"),
        F.posexplode(F.try_variant_get("_v", "$.close_approach_data", "array<variant>"))
        .alias("approach_index", "_a"))

    def text(path: str):
        return string_at(F.col("_a"), path)

    def number(path: str):
        t = text(path)
        return F.when(finite_decimal(t), t.try_cast("double"))

    return approaches.select(
        "response_id", *keep, "date", "_entry", F.col("position").cast("int").alias("position"),
        F.col("approach_index").cast("int").alias("approach_index"), "object_id",
        text("$.close_approach_date").alias("close_approach_date"),
        number("$.relative_velocity.kilometers_per_second").alias("velocity_kps"),
        number("$.miss_distance.kilometers").alias("miss_km"),
        text("$.orbiting_body").alias("orbiting_body")).distinct().drop("_entry")


def explode_close_approaches(spark: SparkSession, base: str) -> DataFrame:
    """Every close approach of every object, with numeric velocity and distance."""
    return listed_approaches(_responses(spark, base))


PUBLISHED = ["response_id", "run_id", "date", "position", "message_id", "name",
             "estimated_diameter_min", "estimated_diameter_max", "is_potentially_hazardous",
             "close_approach_date", "relative_velocity", "miss_distance"]


def _publishable(objects: DataFrame) -> DataFrame:
    return objects.where(F.col("reason") == VALID).select(
        "response_id", "run_id", "date", "_entry", F.col("position").cast("int").alias("position"), "name",
        F.col("diameter_min").alias("estimated_diameter_min"),
        F.col("diameter_max").alias("estimated_diameter_max"),
        F.col("hazardous").alias("is_potentially_hazardous"), "close_approach_date",
        F.col("velocity_text").alias("relative_velocity"),
        F.col("distance_text").alias("miss_distance"))


def publish_responses(responses: DataFrame, out: str, topic: str = "neo.close_approaches",
                      partitions: int = 4, mode: str = "append") -> DataFrame:
    """Flatten ok responses into producer messages and publish them.

    Writes ``out``/published (one row per valid object, with a fresh random
    message id), ``out``/topic (the producer-shaped JSON messages),
    ``out``/rejects (invalid objects with reason and raw text) and
    ``out``/failed_windows (responses that are not ok).  One bad object is set
    aside without stopping the run.  The ids are fixed by the first write and
    the topic is built from what was written, so both always agree.
    """
    objects = write_parquet(flat_objects_with_text(responses).distinct(), f"{out}/objects", mode=mode)
    valid = _publishable(objects).withColumn("message_id", F.expr("uuid()"))
    published = write_parquet(valid.select(*PUBLISHED), f"{out}/published", mode=mode)
    message = producer_message(
        F.col("date"), F.col("name"), F.col("estimated_diameter_min"),
        F.col("estimated_diameter_max"), F.col("is_potentially_hazardous"),
        F.col("close_approach_date"), F.col("relative_velocity"), F.col("miss_distance"),
        F.col("message_id"))
    write_topic(published.select(encode_json(message).alias("value")), f"{out}/topic", topic,
                partitions=partitions, mode=mode)
    write_parquet(rejected_objects(objects), f"{out}/rejects", mode=mode)
    failed = fetch_status(responses).where(F.col("status") != "ok")
    write_parquet(failed, f"{out}/failed_windows", mode=mode)
    return published


def flat_objects_with_text(responses: DataFrame) -> DataFrame:
    return feed_objects(responses).select(*FLAT_OBJECT, "_entry", "_min_text", "_max_text", "object_id",
                                          "run_id", "reason", "_object_text")


def rejected_objects(objects: DataFrame) -> DataFrame:
    """Invalid feed objects with their place, reason and raw text."""
    return objects.where(F.col("reason") != VALID).select(
        "response_id", "date", F.col("position").cast("int").alias("position"), "reason",
        F.col("_object_text").alias("raw_text"))


def publish_feed_runs(spark: SparkSession, base: str) -> DataFrame:
    """Publish every landed response's valid objects to the topic folder."""
    return publish_responses(_responses(spark, base), job_dir(spark, "publish"))


INGESTED = ["response_id", "date", "position", "id", "name", "estimated_diameter_min",
            "estimated_diameter_max", "is_potentially_hazardous", "close_approach_date",
            "relative_velocity", "miss_distance"]


def stored_form(objects: DataFrame) -> DataFrame:
    """Valid feed objects in the stored-table form, keyed by response and place."""
    valid = objects.where(F.col("reason") == VALID)
    return valid.select(
        "response_id", "date", F.col("position").cast("int").alias("position"),
        stable_id(*[F.col(c) for c in NATURAL_KEY]).alias("id"), "name",
        to_float(F.col("_min_text")).alias("estimated_diameter_min"),
        to_float(F.col("_max_text")).alias("estimated_diameter_max"),
        F.col("hazardous").alias("is_potentially_hazardous"), "close_approach_date",
        to_float(F.col("velocity_text")).alias("relative_velocity"),
        to_float(F.col("distance_text")).alias("miss_distance"))


def ingest_responses(responses: DataFrame, out: str) -> DataFrame:
    """Turn landed responses into stored records, as the stream would store them.

    Writes ``out``/ingested (rows with response, date and position),
    appends their record columns to the store at ``out``/records, and sets
    invalid objects aside in ``out``/rejects and failed fetches in
    ``out``/failed_windows.
    """
    objects = write_parquet(flat_objects_with_text(responses).distinct(), f"{out}/objects", mode="append")
    ingested = write_parquet(stored_form(objects), f"{out}/ingested", mode="append")
    store = RecordStore(f"{out}/records", responses.sparkSession).ensure()
    store.append(ingested)
    write_parquet(rejected_objects(objects), f"{out}/rejects", mode="append")
    write_parquet(fetch_status(responses).where(F.col("status") != "ok"),
                  f"{out}/failed_windows", mode="append")
    return ingested


def ingest_feed_to_records(spark: SparkSession, base: str) -> DataFrame:
    """Batch end to end: landed responses straight into stored records."""
    return ingest_responses(_responses(spark, base), job_dir(spark, "ingest"))


def daily_run_records(spark: SparkSession, base: str, run_date: str = "2024-03-15") -> DataFrame:
    """The daily entry point: the records stored by the runs of one logical date."""
    runs = read_table(spark, base, "run_requests").where(
        utc_date(F.col("logical_date")) == F.to_date(F.lit(run_date))).select("run_id")
    responses = _responses(spark, base).join(runs, "run_id", "left_semi")
    return ingest_responses(responses, job_dir(spark, f"daily-{run_date}"))


def window_bounds(runs: DataFrame) -> DataFrame:
    """Each run's inclusive fetch window: its date back ``lookback`` days."""
    end = utc_date(F.col("logical_date"))
    lookback = F.coalesce(F.col("lookback_days"), F.lit(DEFAULT_LOOKBACK_DAYS))
    valid = lookback >= 0
    return runs.select(
        "run_id", F.date_sub(end, lookback).alias("window_start"), end.alias("window_end"),
        F.when(valid, lookback + 1).otherwise(F.lit(0)).cast("int").alias("n_dates"),
        valid.alias("valid"))


def run_window_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Turn each run's logical date into the inclusive window it requests."""
    return window_bounds(read_table(spark, base, "run_requests"))


def run_coverage_gaps(spark: SparkSession, base: str, first: str = "2024-01-01",
                      last: str = "2024-12-31") -> DataFrame:
    """Calendar dates no ok fetch covered, with the fetches that tried."""
    responses = _responses(spark, base)
    covered = (explode_dates(with_fetch_status(responses))
               .select(F.try_to_date("date", "yyyy-MM-dd").alias("date")).where(F.col("date").isNotNull())
               .distinct())
    windows = responses.select("response_id", F.try_to_date("window_start", "yyyy-MM-dd").alias("s"),
                               F.try_to_date("window_end", "yyyy-MM-dd").alias("e")).distinct()
    tried = (windows.where(F.col("s") <= F.col("e"))
             .select("response_id", F.explode(F.sequence("s", "e")).alias("date"))
             .distinct().groupBy("date").agg(F.count(F.lit(1)).alias("attempts")))
    calendar = responses.sparkSession.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).alias("date"))
    gaps = calendar.join(covered, "date", "left_anti")
    return gaps.join(tried, "date", "left").select(
        "date", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))


def feed_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Objects whose first-approach figures changed between fetches of a date."""
    objects = flat_objects(_responses(spark, base)).where(F.col("object_id").isNotNull())
    return (objects.groupBy("date", "object_id")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count_distinct(F.struct("velocity_text", "distance_text")).alias("versions"))
            .where(F.col("versions") > 1))


def object_attribute_history(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 history of each object's name, size and hazard flag across fetches."""
    objects = flat_objects(_responses(spark, base)).where(F.col("object_id").isNotNull())
    attrs = F.struct("name", "diameter_min", "diameter_max", "hazardous")
    per_fetch = objects.groupBy("object_id", "fetched_at").agg(F.min(attrs).alias("a"))
    order = Window.partitionBy("object_id").orderBy("fetched_at")
    starts = per_fetch.withColumn("_prev", F.lag("a").over(order)).where(
        F.col("_prev").isNull() | ~F.col("a").eqNullSafe(F.col("_prev")))
    versions = starts.withColumn("valid_to", F.lead("fetched_at").over(order))
    return versions.select("object_id", F.col("fetched_at").alias("valid_from"), "valid_to",
                           "a.name", "a.diameter_min", "a.diameter_max", "a.hazardous",
                           F.col("valid_to").isNull().alias("is_current"))


def feed_catalog_diameter_check(spark: SparkSession, base: str,
                                tolerance: float = 0.01) -> DataFrame:
    """Feed objects whose maximum diameter differs from the catalog's by > 1%."""
    objects = flat_objects(_responses(spark, base)).where(
        F.col("object_id").isNotNull() & F.col("diameter_max").isNotNull())
    catalog = read_table(spark, base, "neo_catalog").where(F.col("diameter_km_max") > 0).select(
        F.col("neo_id").cast("string").alias("object_id"), F.col("neo_id").alias("_neo_id"),
        F.col("diameter_km_max").alias("catalog_diameter_max"))
    joined = objects.join(catalog, "object_id")
    rel = F.abs(F.col("diameter_max") - F.col("catalog_diameter_max")) / F.col("catalog_diameter_max")
    return joined.where(rel > tolerance).select(
        "response_id", "date", F.col("position").cast("int").alias("position"),
        F.col("_neo_id").alias("object_id"), F.col("diameter_max").alias("feed_diameter_max"),
        "catalog_diameter_max", rel.alias("rel_diff"))


def land_feed_windows(runs: DataFrame, fetch: Callable[[DataFrame, str], DataFrame], out: str) -> DataFrame:
    """Fetch every valid run's window, land it, and report its status.

    ``fetch`` takes the windows and the folder to land their responses in
    (``out``/responses, the ``feed_responses`` layout).  The result has one row
    per fetch with its status and counts, plus one ``invalid_window`` row per run
    whose lookback is negative, so no run disappears silently.
    """
    bounds = window_bounds(runs)
    landed = fetch(bounds.where("valid"), f"{out}/responses")
    invalid = bounds.where(~F.col("valid")).select(
        F.lit(None).cast("bigint").alias("response_id"), "run_id",
        F.date_format("window_start", "yyyy-MM-dd").alias("window_start"),
        F.date_format("window_end", "yyyy-MM-dd").alias("window_end"),
        F.lit("invalid_window").alias("status"), F.lit(0).alias("date_count"),
        F.lit(0).cast("bigint").alias("object_count"))
    return fetch_status(landed).unionByName(invalid)


def fetch_feed_windows(spark: SparkSession, base: str) -> DataFrame:
    """Every run's window with its response and status.

    Windows are fetched from the feed whose address ``apsis.feed.url`` holds, with
    the key in the environment variable ``APSIS_FEED_KEY``.  Without an address,
    the latest landed response of each window answers.
    """
    url = spark.conf.get("apsis.feed.url", None)
    if url:
        feed = HttpFeed(url, os.environ.get("APSIS_FEED_KEY"))
        fetch = lambda windows, out: fetch_windows(windows, feed, out)
    else:
        fetch = lambda windows, out: landed_windows(windows, read_table(spark, base, "feed_responses"), out)
    return land_feed_windows(read_table(spark, base, "run_requests"), fetch, job_dir(spark, "fetch"))
