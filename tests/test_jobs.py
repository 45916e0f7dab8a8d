"""Commit-log reports, replay, components, identity, fetch and delivery jobs."""

from __future__ import annotations

import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from apsis.operators.components import connected_components
from apsis.plans import approaches, connectors, feed, identity, models, offsets
from apsis.plans.feed import land_feed_windows
from apsis.plans.identity import identity_groups
from apsis.schemas import RECORD_COLUMNS, RECORD_TABLE
from apsis.sources.feed_fetch import HttpFeed, fetch_windows
from tests.conftest import rows_of


def test_diameter_fit_matches_sql(spark, base, duck):
    from apsis.plans.models_sql import DIAMETER_MAGNITUDE_FIT_SQL

    got = models.diameter_magnitude_fit(spark, base).collect()[0]
    want = duck.execute(DIAMETER_MAGNITUDE_FIT_SQL).fetchone()
    assert got["n"] == want[2]
    for value, expected in zip((got["slope"], got["intercept"], got["r2"]),
                               (want[0], want[1], want[3])):
        assert math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-12)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    return {n: min(group) for group in members.values() for n in group}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += [(1000 + i, 1001 + i) for i in range(120)]          # one long chain
    edges += [(2000, 2000), (2001, 2002), (2002, 2001), (2001, 2002)]  # loop and repeats
    edges += [(3000, 3000 + i) for i in range(1, 80)]             # a hub
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_identity_groups_follow_rename_chains(spark):
    # Made-up ids and names for the test: 10 was renamed A -> B, the feed
    # published B and C under id "77"; 20 stands alone; "x9" and "5" are ids
    # outside the catalog, and only "5" reads as a number.
    links = spark.createDataFrame(
        [("10", "A"), ("10", "B"), ("77", "B"), ("77", "C"), ("20", "D"),
         ("x9", "E"), ("5", "E"), ("x9", "F")], "id_text string, name string")
    catalog = spark.createDataFrame([("10", 10), ("20", 20)], "id_text string, neo_id long")
    got = {r["name"]: (r["object_key"], r["names_in_group"])
           for r in identity_groups(links, catalog).collect()}
    assert got == {"A": (10, 3), "B": (10, 3), "C": (10, 3), "D": (20, 1),
                   "E": (5, 2), "F": (5, 2)}


def test_groups_with_one_key_are_one_object(spark):
    """Made-up groups: A and B share key 7, as does C of another group; D has no key."""
    groups = spark.createDataFrame([("A", 7), ("B", 7), ("C", 7), ("D", None), ("E", 9)], "name string, object_key long")
    catalog = spark.createDataFrame([("B", 7, False), ("A", 70, False), ("E", 90, True)],
                                    "name string, neo_id long, is_potentially_hazardous boolean")
    passes = spark.createDataFrame([("A", "d1", 5.0, False), ("C", "d1", 3.0, True), ("C", "d2", 9.0, False),
                                    ("D", "d1", 1.0, True)],
                                   "name string, date string, miss_distance float, is_potentially_hazardous boolean")
    got = identity.describe_objects(groups, catalog, passes.withColumn("close_approach_date", F.col("date")))
    assert {tuple(r) for r in got.withColumn("names", F.concat_ws(",", "names")).collect()} == {
        (7, "B", "A,B,C", 2, "d1", "d2", 3.0, True), (9, "E", "E", 0, None, None, None, True)}


def test_repeated_upserts_are_overwrites(spark):
    root = tempfile.mkdtemp(prefix="keyed-", dir="/tmp") + "/store"
    row = ("k1", "2024-01-01", "n", 0.1, 0.2, True, "2024-01-01", 1.0, 2.0)
    both = spark.createDataFrame([row, ("k2",) + row[1:]], RECORD_TABLE)
    assert connectors.upsert_records(both, root).count() == 2
    assert connectors.upsert_records(both, root).count() == 2
    newer = spark.createDataFrame([("k1",) + row[1:7] + (5.0, 2.0)], RECORD_TABLE)
    got = {r["id"]: r["relative_velocity"] for r in connectors.upsert_records(newer, root).collect()}
    assert got == {"k1": 5.0, "k2": 1.0}


def test_upsert_to_keyed_store_keeps_latest_per_approach(spark, base):
    got = rows_of(connectors.upsert_to_keyed_store(spark, base))
    want = rows_of(approaches.dedup_latest_messages(spark, base).select(*RECORD_COLUMNS))
    assert got == want


def test_landed_responses_answer_for_every_run(spark, base):
    report = feed.fetch_feed_windows(spark, base)
    runs = spark.read.parquet(f"{base}/run_requests.parquet")
    assert report.count() == runs.count()
    status = feed.feed_fetch_status(spark, base).select("response_id", F.col("status").alias("landed_as"))
    answered = report.where("response_id IS NOT NULL").join(status, "response_id")
    assert answered.count() > 0 and answered.where("status != landed_as").isEmpty()
    assert {r.status for r in report.where("response_id IS NULL").distinct().collect()} <= {"failed", "invalid_window"}


def test_windows_are_fetched_in_parallel_and_bad_answers_are_reported(spark):
    """Made-up feed: one window answers, one has an error, one request fails."""
    answers = {"2024-01-01": (200, '{"near_earth_objects": {"2024-01-08": [{}, {}]}}'), "2024-02-01": (503, "busy")}
    runs = spark.createDataFrame([(1, "2024-01-08", 7), (2, "2024-02-08", 7), (3, "2024-03-08", 7), (4, "2024-04-08", -1)],
                                 "run_id long, day string, lookback_days int").select(
        "run_id", F.to_timestamp("day").alias("logical_date"), "lookback_days")
    out = tempfile.mkdtemp(dir="/tmp") + "/fetch"
    report = land_feed_windows(runs, lambda windows, place: fetch_windows(
        windows, lambda start, end: answers.get(start, (None, None)), place), out)
    assert {r.run_id: (r.status, r.object_count) for r in report.collect()} == {
        1: ("ok", 2), 2: ("failed", 0), 3: ("failed", 0), 4: ("invalid_window", 0)}


def test_http_feed_failure_is_a_row_and_hides_the_key(spark):
    secret = "made-up-key-for-test"
    runs = spark.createDataFrame([(1, "2024-01-08 10:00:00", None)],
                                 "run_id long, logical_date string, lookback_days int").select(
        "run_id", F.to_timestamp("logical_date").alias("logical_date"), "lookback_days")
    remote = HttpFeed("http://127.0.0.1:9/feed", api_key=secret, timeout_s=2)
    out = tempfile.mkdtemp(dir="/tmp") + "/fetch"
    report = land_feed_windows(runs, lambda windows, place: fetch_windows(windows, remote, place), out)
    assert [r["status"] for r in report.collect()] == ["failed"]
    landed = spark.read.parquet(f"{out}/responses").collect()
    assert secret not in repr(landed) and secret not in repr(remote)


def test_failed_send_fails_the_job(spark):
    blocker = tempfile.mkdtemp(dir="/tmp") + "/topic"
    with open(blocker, "w") as fh:
        fh.write("not a folder")
    values = spark.createDataFrame([("m1", '{"a": 1}')], "message_id string, value string")
    with pytest.raises(Exception):
        connectors.send_messages(values, blocker)
    assert os.path.isfile(blocker)
