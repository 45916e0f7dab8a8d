"""Carry out runs from their fetched window to stored records.

The topic and the table last from call to call.  A run's messages take the next
offsets of the topic, and the commit that reserves them also marks the run as
done, so carrying it out again adds nothing.  The consumer then stores whatever
the topic holds beyond its own committed offsets: what a job that died left
unread is stored by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from apsis.operators.messages import inspect_messages, with_stable_id
from apsis.operators.numbering import number_rows
from apsis.plans.feed import flat_objects_with_text, rejected_objects
from apsis.plans.fetches import ATTEMPT, attempts, landed_fetches
from apsis.schemas import FLAT_RECORD, RECORD_COLUMNS, RECORD_FIELDS, VALID
from apsis.session import job_dir
from apsis.sinks.committed import CommittedTable
from apsis.sinks.files import write_parquet
from apsis.sinks.topic import encode_json, producer_message
from apsis.sources.tables import read_table

TOPIC_PARTITIONS = 4
_RECORD = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLAT_RECORD.fields)


def run_topic(spark: SparkSession, place: str) -> CommittedTable:
    """Messages, with their run and place in the feed as headers; an entry per run and partition."""
    return CommittedTable(spark, f"{place}/topic",
                          "partition int, offset bigint, timestamp timestamp, value binary, run_id bigint, "
                          "position int", "run_id bigint, partition int, end_offset bigint")


def run_records(spark: SparkSession, place: str) -> CommittedTable:
    """Stored records with their message's place; an entry per topic partition read."""
    return CommittedTable(spark, f"{place}/records",
                          f"id string, {_RECORD}, run_id bigint, position int, partition int, offset bigint",
                          "partition int, end_offset bigint")


def chosen_fetches(runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """The one fetch that each run uses: its first successful attempt; null where it has none."""
    best = attempts(fetches).where("ok").groupBy("run_id").agg(
        F.min(F.struct("attempt", "fetched_at", "source", "fetch_id")).alias("chosen"))
    return runs.select("run_id", "logical_date").distinct().join(best, "run_id", "left").select(
        "run_id", "logical_date", "chosen.*")


def publish_runs(runs: DataFrame, fetches: DataFrame, place: str, work: str) -> None:
    """Append the messages of runs that the topic does not hold yet.

    Runs without a successful attempt are listed in ``work``/unfetched and stay open, so a
    later fetch can still serve them.  Invalid objects go to ``work``/rejects.
    """
    topic = run_topic(runs.sparkSession, place)
    done = topic.entries()
    chosen = write_parquet(
        chosen_fetches(runs.join(done.select("run_id"), "run_id", "left_anti"), fetches), f"{work}/chosen")
    write_parquet(chosen.where("fetch_id IS NULL").select("run_id", "logical_date"), f"{work}/unfetched")
    used = fetches.join(chosen.where("fetch_id IS NOT NULL").select(*ATTEMPT), ATTEMPT, "left_semi")
    objects = write_parquet(flat_objects_with_text(used).distinct(), f"{work}/objects")
    write_parquet(rejected_objects(objects), f"{work}/rejects")

    message = producer_message(
        F.col("date"), F.col("name"), F.col("diameter_min"), F.col("diameter_max"), F.col("hazardous"),
        F.col("close_approach_date"), F.col("velocity_text"), F.col("distance_text"), F.expr("uuid()"))
    partition = F.pmod(F.xxhash64("run_id", "date", "_entry", "position"), F.lit(TOPIC_PARTITIONS)).cast("int")
    valid = objects.where(F.col("reason") == VALID).join(chosen.select("run_id", "logical_date"), "run_id").select(
        "run_id", F.col("position").cast("int").alias("position"), partition.alias("partition"),
        F.struct("logical_date", "run_id", "date", "_entry", "position").alias("order"),
        encode_json(message).alias("value"))
    ends = write_parquet(done.groupBy("partition").agg(F.max("end_offset").alias("end")), f"{work}/ends")
    numbered = number_rows(valid, "partition", "order", f"{work}/numbered").join(
        ends, "partition", "left").withColumns({
            "offset": F.col("place") + F.coalesce("end", F.lit(0)), "timestamp": F.current_timestamp()})

    def reserved(written: DataFrame) -> DataFrame:
        taken = written.groupBy("run_id", "partition").agg((F.max("offset") + 1).alias("end_offset"))
        # A run whose response has no valid object is done as well.
        return chosen.where("fetch_id IS NOT NULL").select("run_id").join(taken, "run_id", "left")

    topic.commit(numbered, reserved)


def store_new_messages(spark: SparkSession, place: str, work: str) -> None:
    """Store the topic's messages that lie beyond the table's committed offsets."""
    topic, table = run_topic(spark, place), run_records(spark, place)
    read = table.entries().groupBy("partition").agg(F.max("end_offset").alias("read"))
    new = topic.rows().drop("commit").join(read, "partition", "left").where(
        F.col("offset") >= F.coalesce("read", F.lit(0))).drop("read")
    checked = write_parquet(inspect_messages(new), f"{work}/checked")
    write_parquet(checked.where(F.col("reason") != VALID).select("partition", "offset", "reason", "raw_text"),
                  f"{work}/bad-messages")
    ends = checked.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    place_columns = ["run_id", "position", "partition", "offset"]
    table.commit(with_stable_id(checked.where(F.col("reason") == VALID).select(*RECORD_FIELDS, *place_columns)),
                 lambda written: ends)


def carry_out_runs(runs: DataFrame, fetches: DataFrame, place: str) -> DataFrame:
    """Publish and store ``runs`` into the topic and table under ``place``; return the whole table."""
    spark = runs.sparkSession
    work = job_dir(spark, "backfill")
    publish_runs(runs, fetches, place, work)
    store_new_messages(spark, place, work)
    return run_records(spark, place).rows().select(
        "run_id", "date", "position", *[c for c in RECORD_COLUMNS if c != "date"])


def backfill_runs_to_records(spark: SparkSession, base: str, place: str | None = None) -> DataFrame:
    """Every requested run carried out, in order of logical date, into one topic and one table.

    ``place`` is the folder of both; give the same one again to continue them.
    """
    return carry_out_runs(read_table(spark, base, "run_requests"), landed_fetches(spark, base),
                          place or job_dir(spark, "runs"))
