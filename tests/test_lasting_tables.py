"""Jobs that keep growing one topic, table or calendar, over all fetches and in pieces."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from apsis.plans import backfill, calendar, completeness, completeness_sql, drift, fetches, fetches_sql
from apsis.plans.compaction import compact_records, record_store_compaction
from apsis.plans.fetches import landed_fetches
from apsis.schemas import RECORD_TABLE
from apsis.sinks.committed import CommittedTable
from apsis.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, rows_of


def _folder() -> str:
    return tempfile.mkdtemp(prefix="lasting-") + "/place"


@pytest.mark.parametrize("job,query", [
    (fetches.feed_response_latency, fetches_sql.WAITING_TIMES_SQL),
    (backfill.backfill_runs_to_records, fetches_sql.RECORDS_OF_RUNS_SQL),
    (calendar.approach_calendar, fetches_sql.APPROACH_CALENDAR_SQL),
    (calendar.upcoming_risk_watchlist, fetches_sql.COMING_PASSES_SQL),
    (fetches.withdrawn_approaches, fetches_sql.WITHDRAWN_OBJECTS_SQL),
    (completeness.ingest_completeness_by_date, completeness_sql.STAGE_COUNTS_BY_DATE_SQL),
    (drift.object_orbit_drift, fetches_sql.SUCCESSIVE_CHANGES_SQL),
    (record_store_compaction, "SELECT * FROM neo_records"),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_reference_sql(spark, base, duck, job, query):
    assert_same_rows(job(spark, base), duck, query)


def test_runs_in_parts_and_again_store_each_record_once(spark):
    """Two halves one after the other, with a repeat, give the rows of one call; offsets stay unique."""
    base = data_dir("sf0.001")
    runs, landed, place = read_table(spark, base, "run_requests"), landed_fetches(spark, base), _folder()
    half = runs.where("run_id % 2 = 0")
    first = rows_of(backfill.carry_out_runs(half, landed, place))
    assert first and rows_of(backfill.carry_out_runs(half, landed, place)) == first
    parts = rows_of(backfill.carry_out_runs(runs, landed, place))
    assert parts == rows_of(backfill.carry_out_runs(runs, landed, _folder()))
    topic = backfill.run_topic(spark, place).rows().groupBy("partition").agg(
        F.count("offset").alias("n"), F.count_distinct("offset").alias("offsets"), F.max("offset").alias("last"))
    assert all(r.n == r.offsets == r.last + 1 for r in topic.collect())


def test_messages_left_unread_by_a_stopped_job_are_stored_by_the_next(spark):
    base, place = data_dir("sf0.001"), _folder()
    runs, landed = read_table(spark, base, "run_requests"), landed_fetches(spark, base)
    backfill.publish_runs(runs, landed, place, _folder())
    assert backfill.run_records(spark, place).rows().isEmpty()
    stored = backfill.carry_out_runs(runs, landed, place)
    assert stored.count() == backfill.run_topic(spark, place).rows().count() > 0


def test_rows_without_an_entry_do_not_count(spark):
    table = CommittedTable(spark, _folder(), "a int", "b int")
    table.commit(spark.range(3).selectExpr("CAST(id AS INT) a"), lambda rows: rows.selectExpr("a AS b"))
    spark.range(9).selectExpr("CAST(id AS INT) a").write.parquet(f"{table.root}/rows/commit=000000000001-stopped")
    assert table.rows().count() == 3


def test_calendar_does_not_depend_on_order_or_repeats(spark):
    base, place = data_dir("sf0.001"), _folder()
    landed = landed_fetches(spark, base)
    for part in ("response_id < 0", "response_id % 2 = 0", "response_id % 2 = 1", "response_id % 2 = 0"):
        parts = calendar.add_fetches(landed.where(part), place)
    assert rows_of(parts) == rows_of(calendar.add_fetches(landed, _folder()))


def test_listings_are_withdrawn_only_by_fetches_of_their_date(spark):
    """Made-up fetches at times 1 to 4: object a is dropped for good, b comes back, c's date is not fetched again."""
    listed = [("d1", 1, "a", "old"), ("d1", 2, "a", None), ("d1", 2, "a", "A"), ("d1", 1, "b", "B"), ("d1", 4, "b", "B"),
              ("d1", 3, None, None), ("d2", 1, "c", "C"), ("d3", 2, "e", None), ("d3", 4, None, None)]
    rows = spark.createDataFrame(listed * 2, "date string, s long, object_id string, name string").select(
        "date", F.timestamp_seconds("s").alias("fetched_at"), "object_id", "name")
    got = {tuple(r) for r in fetches.dropped_listings(rows).select(
        "date", "object_id", "name", *[F.unix_seconds(c) for c in ("first_listed", "last_listed", "dropped_at")]).collect()}
    assert got == {("d1", "a", "A", 1, 2, 3), ("d3", "e", None, 2, 2, 4)}


def test_stages_merge_whatever_is_repeated(spark):
    """Made-up keys: k1 is seen at all stages, k2 is not published, k3 is consumed but not stored."""
    seen = [("k1", 1), ("k1", 6), ("k1", 8), ("k2", 1), ("k3", 2), ("k3", 6), ("k4", 8)]
    keys = spark.createDataFrame([("d", name, "c", bits) for name, bits in seen * 3],
                                 "date string, name string, close_approach_date string, stages int")
    assert tuple(completeness.counts_by_date(completeness.stages_reached(keys)).first()) == ("d", 2, 2, 2, 2, 1, 1)


def test_compaction_keeps_odd_dates_apart_and_sizes_files(spark):
    """Made-up records: texts that are no date, null and empty come back as they were."""
    texts = [None, "", " ", "2024-02-30", "2024-01-02", "2024-01-02 ", "a/b=c%", "__HIVE_DEFAULT_PARTITION__"]
    rows = [(f"id-{i}-{t}", t, "name ", 0.1, None, True, t, 1.5, 2.5) for i in range(5) for t in texts]
    rows += [(f"large-{i}", "2024-05-05", f"name {i}", 0.1, 0.2, False, "x", float(i), 2.5) for i in range(20000)]
    source = _folder()
    spark.createDataFrame(rows, RECORD_TABLE).repartition(7).write.parquet(source)
    records = spark.read.parquet(source)
    once = _folder()
    got = compact_records(records, once, target_bytes=200_000)
    assert rows_of(got) == rows_of(records)
    assert rows_of(compact_records(got, _folder(), target_bytes=200_000)) == rows_of(records)
    files = {r.day: r.n for r in spark.read.parquet(once).select("day", "_metadata.file_path").distinct()
             .groupBy("day").agg(F.count("*").alias("n")).collect()}
    assert len(files) == len(texts) + 1 and files.pop("2024-05-05") > 1 and set(files.values()) == {1}


def test_a_hot_object_is_spread_and_its_changes_add_up(spark):
    """A made-up object with most approaches lies in several partitions."""
    days = spark.range(3000).select(
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("n"), "id")).otherwise("hot").alias("name"),
        F.date_format(F.date_add(F.lit("2000-01-01"), F.col("id").cast("int")), "yyyy-MM-dd").alias("date"))
    rows = days.withColumns({"close_approach_date": F.col("date"), "relative_velocity": F.lit(1.0).cast("float"),
                             "miss_distance": F.rand(1).cast("float")})
    folder = _folder()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        changes = drift.successive_changes(rows, folder).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    hot = rows.where("name = 'hot'").orderBy("date").toPandas().miss_distance.astype("float64")
    assert set(changes.name) == {"hot"} and len(changes) == len(hot) - 1
    assert changes.miss_change_km.sum() == pytest.approx(hot.iloc[-1] - hot.iloc[0])
    assert spark.read.parquet(folder).where("name = 'hot'").select("_part").distinct().count() > 1
