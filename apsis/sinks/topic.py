"""Publish messages to a topic: a broker through Spark's Kafka sink, or a
Parquet folder with the same envelope columns (the file twin of a topic).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from apsis.functions.ids import random_id


def _plain_decimal(x: Column) -> Column:
    """Shortest round-trip text of a finite float; plain notation where a decimal holds it."""
    text = x.cast("string")
    decimal = text.try_cast("decimal(38,18)").cast("string")
    as_decimal = F.when(decimal.cast("float") == x.cast("float"), decimal)
    trimmed = F.regexp_replace(F.regexp_replace(as_decimal, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.coalesce(trimmed, text))


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)


def producer_message(date: Column, name: Column, diameter_min: Column, diameter_max: Column,
                     hazardous: Column, close_approach_date: Column, velocity_text: Column,
                     distance_text: Column, message_id: Column) -> Column:
    """The producer's message as a struct with the producer's key names and order."""
    return F.struct(
        message_id.alias("id"), date.alias("Date"), name.alias("Name"),
        F.struct(diameter_min.alias("min"), diameter_max.alias("max"))
        .alias("Estimated Diameter (km)"),
        hazardous.alias("Is Potentially Hazardous"),
        close_approach_date.alias("Close Approach Date"),
        velocity_text.alias("Relative Velocity (km/s)"),
        distance_text.alias("Miss Distance (km)"))


def encode_json(message: Column) -> Column:
    """UTF-8 JSON bytes of a message struct; nulls are written, never dropped."""
    return F.to_json(message, {"ignoreNullFields": "false"}).cast("binary")


def encode_records(records: DataFrame) -> DataFrame:
    """Stored records as producer-shaped messages: (record_id, value).

    Measures become JSON numbers (diameters) or plain decimal text (velocity
    and distance) that read back to the same 32-bit float; non-finite values
    are written as null so that every value is valid JSON.
    """
    message = producer_message(
        F.col("date"), F.col("name"), _finite(F.col("estimated_diameter_min")),
        _finite(F.col("estimated_diameter_max")), F.col("is_potentially_hazardous"),
        F.col("close_approach_date"), _plain_decimal(F.col("relative_velocity")),
        _plain_decimal(F.col("miss_distance")), F.col("id"))
    return records.select(F.col("id").alias("record_id"), encode_json(message).alias("value"))


def write_topic(messages: DataFrame, folder: str, topic: str, partitions: int = 4,
                records_per_file: int = 1000, mode: str = "append") -> DataFrame:
    """Append ``messages`` (a ``value`` column, others kept) to a topic folder.

    Rows are spread over ``partitions`` topic partitions by Spark partition,
    keyless, with offsets unique and increasing within each write; files hold
    at most ``records_per_file`` rows so that a reader can pace itself by
    files.  Returns what was written.  A failed write fails the job.
    """
    envelope = messages.select(
        "*", F.lit(None).cast("binary").alias("key"), F.lit(topic).alias("topic"),
        F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    (envelope.write.mode(mode).option("maxRecordsPerFile", records_per_file)
     .parquet(folder))
    return messages.sparkSession.read.parquet(folder)


def kafka_writer_options(bootstrap_servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Options for ``df.write.format('kafka')``: keyless, acknowledged sends.

    ``acks=all`` and a bounded delivery timeout make a failed send fail the
    task (and, after retries, the job) instead of being swallowed.
    """
    options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic,
               "kafka.acks": "all", "kafka.delivery.timeout.ms": "120000",
               "kafka.enable.idempotence": "true"}
    options.update(extra)
    return options


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str,
                     **extra: str) -> None:
    """Send each row's ``value`` to a broker topic with no key.

    Needs the spark-sql-kafka package on the classpath.
    """
    (messages.select(F.col("value").cast("binary").alias("value"))
     .write.format("kafka").options(**kafka_writer_options(bootstrap_servers, topic, **extra))
     .save())


__all__ = ["producer_message", "encode_json", "encode_records", "write_topic",
           "kafka_writer_options", "publish_to_kafka", "random_id"]
