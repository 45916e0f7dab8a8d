"""One calendar of all known close approaches, kept up to date fetch by fetch.

The stored rows are their own merge state: an approach's latest figures go with
``last_seen``, so rows of any two calendars merge by the same rule as the
elements of two fetches.  New fetches rewrite only the months that they list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from apsis.functions.text import calendar_date
from apsis.plans.feed import listed_approaches
from apsis.plans.fetches import landed_fetches
from apsis.session import job_dir
from apsis.sinks.committed import CommittedTable
from apsis.sinks.files import write_parquet
from apsis.sources.tables import read_table

KEY = ["object_id", "close_approach_date", "orbiting_body"]
CALENDAR = [*KEY, "velocity_kps", "miss_km", "first_seen", "last_seen"]


def calendar_table(spark: SparkSession, place: str) -> CommittedTable:
    return CommittedTable(spark, f"{place}/calendar",
                          "object_id string, close_approach_date date, orbiting_body string, velocity_kps double, "
                          "miss_km double, first_seen timestamp, last_seen timestamp, month string",
                          "month string", partition_by=("month",))


def merge_sightings(sightings: DataFrame) -> DataFrame:
    """One row per approach: the figures last seen, and when it was first and last seen.

    Of figures seen at the same time, the smaller distance counts, then the smaller
    velocity; unreadable ones come last.
    """
    latest = F.struct((-F.unix_micros("last_seen")).alias("age"), F.col("miss_km").isNull().alias("no_miss"), "miss_km",
                      F.col("velocity_kps").isNull().alias("no_velocity"), "velocity_kps", "last_seen")
    return sightings.groupBy(*KEY).agg(F.min(latest).alias("latest"), F.min("first_seen").alias("first_seen")).select(
        *KEY, "latest.velocity_kps", "latest.miss_km", "first_seen", "latest.last_seen")


def add_fetches(fetches: DataFrame, place: str) -> DataFrame:
    """Merge ``fetches`` into the calendar under ``place`` and return all of it.

    Fetches may come in any order, and again.  Objects without an id and elements
    without a real calendar date are left out.
    """
    spark = fetches.sparkSession
    table, work = calendar_table(spark, place), job_dir(spark, "calendar-update")
    listed = listed_approaches(fetches, "fetched_at").where(
        F.col("object_id").isNotNull() & calendar_date(F.col("close_approach_date")))
    found = write_parquet(merge_sightings(listed.select(
        "object_id", F.try_to_date("close_approach_date", "yyyy-MM-dd").alias("close_approach_date"), "orbiting_body",
        "velocity_kps", "miss_km", F.col("fetched_at").alias("first_seen"), F.col("fetched_at").alias("last_seen"))),
        f"{work}/found")
    month = F.date_format("close_approach_date", "yyyy-MM")
    months = write_parquet(found.select(month.alias("month")).distinct(), f"{work}/months")
    stored = table.latest("month").join(months, "month", "left_semi")
    merged = merge_sightings(stored.select(*CALENDAR).unionByName(found)).withColumn("month", month)
    # Few files per month; a month with very many approaches is split.
    table.commit(merged.hint("rebalance", "month"), lambda written: months)
    return table.latest("month").select(*CALENDAR)


def approach_calendar(spark: SparkSession, base: str, place: str | None = None) -> DataFrame:
    """Every known approach of every object, with the figures of the latest fetch that lists it."""
    return add_fetches(landed_fetches(spark, base), place or job_dir(spark, "approaches"))


def coming_passes(calendar: DataFrame, catalog: DataFrame, as_of: dt.date) -> DataFrame:
    """Dangerous catalog objects that pass Earth after ``as_of``: their next and their closest pass."""
    watched = catalog.where("is_potentially_hazardous OR is_sentry_object").select(
        "neo_id", F.col("neo_id").cast("string").alias("object_id"), "name", "diameter_km_max")
    passes = calendar.where((F.col("orbiting_body") == "Earth") & (F.col("close_approach_date") > F.lit(as_of))
                            & F.col("miss_km").isNotNull())
    per_object = passes.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("passes"),
        F.min(F.struct("close_approach_date", "miss_km")).alias("next"),
        F.min(F.struct("miss_km", "close_approach_date")).alias("closest"))
    return watched.join(per_object, "object_id").select(
        "neo_id", "name", "diameter_km_max", "passes",
        F.col("next.close_approach_date").alias("next_date"), F.col("next.miss_km").alias("next_miss_km"),
        F.col("closest.close_approach_date").alias("closest_date"), F.col("closest.miss_km").alias("closest_miss_km"))


def upcoming_risk_watchlist(spark: SparkSession, base: str, as_of: dt.date = dt.date(2024, 3, 15),
                            place: str | None = None) -> DataFrame:
    """Which dangerous objects come next, from all fetches landed so far."""
    return coming_passes(approach_calendar(spark, base, place), read_table(spark, base, "neo_catalog"), as_of)
