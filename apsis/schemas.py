"""Schemas and column names shared by the feed, topic and table jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Envelope of a topic message, as Spark's Kafka source delivers it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A message is identified by its place in the log.
MESSAGE_ID = ["topic", "partition", "offset"]

# Top-level keys of a producer message, in the order the producer writes them.
MESSAGE_KEYS = ["id", "Date", "Name", "Estimated Diameter (km)", "Is Potentially Hazardous",
                "Close Approach Date", "Relative Velocity (km/s)", "Miss Distance (km)"]

# The flat record the consumer parses (field, Spark type), in table order.
FLAT_RECORD = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("estimated_diameter_min", T.FloatType()),
    T.StructField("estimated_diameter_max", T.FloatType()),
    T.StructField("is_potentially_hazardous", T.BooleanType()),
    T.StructField("close_approach_date", T.StringType()),
    T.StructField("relative_velocity", T.FloatType()),
    T.StructField("miss_distance", T.FloatType()),
])
RECORD_FIELDS = [f.name for f in FLAT_RECORD.fields]

# The stored table: a string id key, then the flat record.
RECORD_TABLE = T.StructType([T.StructField("id", T.StringType())] + FLAT_RECORD.fields)
RECORD_COLUMNS = [f.name for f in RECORD_TABLE.fields]

# One stored approach is identified by these three texts, compared exactly.
NATURAL_KEY = ["date", "name", "close_approach_date"]
MEASURES = ["estimated_diameter_min", "estimated_diameter_max", "is_potentially_hazardous",
            "relative_velocity", "miss_distance"]

# Landed feed responses.
FEED_RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Reasons a message or feed object is set aside, in the order they are tested.
REJECT_REASONS = ["malformed", "missing_field", "bad_number", "bad_date"]
VALID = "valid"

DEFAULT_LOOKBACK_DAYS = 7
