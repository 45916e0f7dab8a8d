"""Landed feed responses: status, date entries, coverage and odd bodies."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from apsis.plans import feed, feed_sql
from apsis.plans.feed import fetch_status, window_bounds
from apsis.operators.feed import explode_dates, feed_objects, with_fetch_status
from tests.conftest import assert_same_rows

CASES = [
    (feed.feed_fetch_status, feed_sql.FETCH_STATUS_SQL),
    (feed.explode_feed_dates, feed_sql.DATE_ENTRIES_SQL),
    (feed.run_coverage_gaps, feed_sql.UNCOVERED_DATES_SQL),
    (feed.flatten_feed_objects, feed_sql.FLAT_OBJECTS_SQL),
    (feed.ingest_feed_to_records, feed_sql.INGESTED_RECORDS_SQL),
    (feed.feed_catalog_diameter_check, feed_sql.CATALOG_DIAMETER_DIFFERENCES_SQL),
    (feed.feed_revisions, feed_sql.REVISED_OBJECTS_SQL),
    (feed.object_attribute_history, feed_sql.ATTRIBUTE_VERSIONS_SQL),
    (feed.explode_close_approaches, feed_sql.ALL_APPROACHES_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_reference_sql(spark, base, duck, job, query):
    assert_same_rows(job(spark, base), duck, query)


def test_daily_run_stores_its_window(spark, base, duck):
    sql = feed_sql.DAILY_RUN_RECORDS_SQL.replace("2024-03-15", "2024-02-05")
    got = feed.daily_run_records(spark, base, run_date="2024-02-05")
    assert got.count() > 0
    assert_same_rows(got, duck, sql)


# A made-up feed object for the tests below.
OBJECT = ('{"id": "1", "name": "(made up)", "estimated_diameter": {"kilometers": '
          '{"estimated_diameter_min": 0.1, "estimated_diameter_max": 0.2}}, '
          '"is_potentially_hazardous_asteroid": false, "close_approach_data": '
          '[{"close_approach_date": "2024-01-01", "relative_velocity": '
          '{"kilometers_per_second": "1.5"}, "miss_distance": {"kilometers": "100.0"}}]}')


def _responses(spark, *rows):
    return spark.createDataFrame(
        [(i, 1, "2024-01-01", "2024-01-01", dt.datetime(2024, 1, 1), status, body)
         for i, (status, body) in enumerate(rows)],
        "response_id long, run_id long, window_start string, window_end string, "
        "fetched_at timestamp, http_status int, body string")


def test_statuses_of_odd_bodies(spark):
    df = _responses(spark, (None, None), (503, "{}"), (200, None), (200, '{"near_earth'),
                    (200, '{"a": 1} trailing'), (200, '{"links": {}}'),
                    (200, '{"near_earth_objects": []}'),
                    (200, '{"near_earth_objects": {"2024-01-01": []}}'))
    got = [r["status"] for r in fetch_status(df).orderBy("response_id").collect()]
    assert got == ["failed", "failed", "malformed", "malformed", "malformed", "empty", "empty",
                   "ok"]


def test_repeated_date_key_counts_add_up(spark):
    body = '{"near_earth_objects": {"2024-01-01": [%s], "2024-01-01": [%s, %s]}}' % (
        (OBJECT,) * 3)
    entries = explode_dates(with_fetch_status(_responses(spark, (200, body))))
    total = entries.select(F.sum(F.size("_objects"))).first()[0]
    assert total == 3
    assert feed_objects(_responses(spark, (200, body))).where("reason = 'valid'").count() == 3
    copies = _responses(spark, (200, body)).unionByName(_responses(spark, (200, body)))
    assert feed.flat_objects(copies).count() == 3
    ingested = feed.ingest_responses(copies, tempfile.mkdtemp(prefix="ingest-"))
    assert sorted(ingested.toPandas().position) == [0, 0, 1]


def test_window_counts_leap_day(spark):
    runs = spark.createDataFrame([(1, dt.datetime(2024, 3, 3, 10), None),
                                  (2, dt.datetime(2024, 3, 3, 10), -1)],
                                 "run_id long, logical_date timestamp, lookback_days int")
    got = {r["run_id"]: (str(r["window_start"]), r["n_dates"], r["valid"])
           for r in window_bounds(runs).collect()}
    assert got == {1: ("2024-02-25", 8, True), 2: ("2024-03-04", 0, False)}
