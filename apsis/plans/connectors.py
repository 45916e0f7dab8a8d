"""Deliveries to external systems: the message broker and the keyed store.

Each job goes to the real system when the session names one, and to its
Parquet twin under the job folder otherwise:

* ``apsis.kafka.bootstrapServers`` (and ``apsis.kafka.topic``) send
  producer messages through Spark's Kafka sink (needs spark-sql-kafka);
* ``apsis.cassandra.keyspace`` (and ``apsis.cassandra.table``) write
  records through the Cassandra connector.

Both writes are plain DataFrame writes: a send or write that fails after
Spark's task retries fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from apsis.operators.messages import inspect_messages, valid_messages, with_stable_id
from apsis.plans.feed import PUBLISHED, _publishable, _responses, flat_objects_with_text
from apsis.schemas import RECORD_FIELDS
from apsis.session import job_dir
from apsis.sinks.files import write_parquet
from apsis.sinks.store import RecordStore, latest_per_id, upsert, upsert_to_cassandra
from apsis.sinks.topic import encode_json, producer_message, publish_to_kafka, write_topic
from apsis.sources.tables import read_for_parsing

DEFAULT_TOPIC = "neo.close_approaches"


def _setting(spark: SparkSession, key: str, default: str | None = None) -> str | None:
    return spark.conf.get(key, default) or default


def send_messages(messages: DataFrame, out: str, bootstrap_servers: str | None = None,
                  topic: str = DEFAULT_TOPIC, partitions: int = 4) -> DataFrame:
    """Send each row's JSON ``value`` keyless to the broker, or to the file topic at ``out``."""
    if bootstrap_servers:
        publish_to_kafka(messages, bootstrap_servers, topic)
        return messages
    return write_topic(messages, out, topic, partitions=partitions)


def publish_to_message_broker(spark: SparkSession, base: str) -> DataFrame:
    """Producer messages for every valid object of the landed responses, sent to the topic.

    Message ids are drawn once and fixed by writing the messages before the
    send, so a retried send repeats the same messages.  Returns the sent
    messages: message id, the record fields as published, and the JSON value.
    """
    out = job_dir(spark, "broker")
    valid = _publishable(flat_objects_with_text(_responses(spark, base))).distinct()
    staged = write_parquet(valid.withColumn("message_id", F.expr("uuid()")).select(*PUBLISHED),
                           f"{out}/staged")
    message = producer_message(
        F.col("date"), F.col("name"), F.col("estimated_diameter_min"),
        F.col("estimated_diameter_max"), F.col("is_potentially_hazardous"),
        F.col("close_approach_date"), F.col("relative_velocity"), F.col("miss_distance"),
        F.col("message_id"))
    values = staged.select("message_id", encode_json(message).alias("value"))
    sent = send_messages(values, f"{out}/topic",
                         _setting(spark, "apsis.kafka.bootstrapServers"),
                         _setting(spark, "apsis.kafka.topic", DEFAULT_TOPIC))
    return sent.select("message_id", F.col("value").cast("string").alias("value"))


def upsert_records(records: DataFrame, out: str, keyspace: str | None = None,
                   table: str = "neo_records") -> DataFrame:
    """Upsert records, one per id, into the Cassandra table or else the record table at ``out``.

    Returns the rows of the record table, or those sent to Cassandra.
    """
    if keyspace:
        upsert_to_cassandra(records, keyspace, table)
        return records
    store = RecordStore(out, records.sparkSession).ensure()
    store.replace(upsert(store.read(), records))
    return store.read()


def upsert_to_keyed_store(spark: SparkSession, base: str) -> DataFrame:
    """Conform every valid topic message and upsert it under its stable id.

    Of several messages for one approach, only the latest published (timestamp,
    then partition, then offset) is sent.
    """
    inspected = inspect_messages(read_for_parsing(spark, base, "neo_messages"))
    records = with_stable_id(valid_messages(inspected, "timestamp", *RECORD_FIELDS))
    return upsert_records(latest_per_id(records, "timestamp", "partition", "offset"), job_dir(spark, "keyed-records"),
                          _setting(spark, "apsis.cassandra.keyspace"),
                          _setting(spark, "apsis.cassandra.table", "neo_records"))
