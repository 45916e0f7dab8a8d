"""Unnest landed feed responses into dates and objects, and check each object.

A good response body is a JSON object whose 'near_earth_objects' maps
yyyy-MM-dd keys to lists of objects.  Bodies are read with streaming JSON
parsing in three levels (body, date map, object list), so a body of any size
is never materialised as one value; only each small object text is parsed
into a VARIANT for typed reads.  Every step is a narrow projection or a
generator: the work is spread by response rows and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from apsis.functions.json_values import json_kind
from apsis.functions.text import calendar_date, finite_decimal
from apsis.operators.common import parse_once, with_json_object
from apsis.schemas import VALID

_BODY_SCHEMA = "array<struct<near_earth_objects: map<string,string>, body_hash: bigint>>"
_KM = "$.estimated_diameter.kilometers"
_FIRST = "$.close_approach_data[0]"


def with_fetch_status(responses: DataFrame) -> DataFrame:
    """Add ``status`` and ``_neo`` (date key -> list text) to each response.

    status: 'failed' when http_status is null or not 200; else 'malformed'
    when the body is null or not one complete JSON object; else 'empty' when
    it has no 'near_earth_objects' object; else 'ok'.
    """
    # The parser ignores what follows a complete value, so the body is followed by
    # its own hash inside an array: text after the object cannot hold that hash.
    body_hash = F.xxhash64("body")
    enclosed = F.concat(F.lit("["), F.col("body"), F.lit(',{"body_hash":'), body_hash.cast("string"),
                        F.lit("}]"))
    parsed = parse_once(responses, _doc=F.from_json(enclosed, _BODY_SCHEMA, {"allowSingleQuotes": "false"}))
    first, last = F.get("_doc", F.lit(0)), F.get("_doc", F.lit(1))
    complete = F.coalesce((F.size("_doc") == 2) & first.isNotNull() & (last["body_hash"] == body_hash),
                          F.lit(False))
    status = (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("failed"))
              .when(~complete, F.lit("malformed"))
              .when(first["near_earth_objects"].isNull(), F.lit("empty"))
              .otherwise(F.lit("ok")))
    return parsed.withColumn("status", status).withColumn(
        "_neo", F.when(F.col("status") == "ok", first["near_earth_objects"])).drop("_doc")


def explode_dates(checked: DataFrame) -> DataFrame:
    """One row per (response, map entry): date key, entry position, list of object texts."""
    entries = checked.where(F.col("status") == "ok").select(
        "*", F.posexplode("_neo").alias("_entry", "date", "_list_text"))
    return entries.withColumn("_objects", F.from_json("_list_text", "array<string>")).drop(
        "_list_text", "_neo")


def explode_objects(dates: DataFrame) -> DataFrame:
    """One row per element of each date list, with its 0-based ``position``."""
    return dates.select("*", F.posexplode("_objects").alias("position", "_object_text")).drop(
        "_objects")


def _typed(v: Column, path: str, kind: str, as_type: str = "string") -> Column:
    return F.when(json_kind(v, path) == kind, F.variant_get(v, path, as_type))


def inspect_objects(objects: DataFrame) -> DataFrame:
    """Add the producer's fields and the first failing reason to each feed object.

    Fields (null when missing or of another JSON type): object_id, name,
    diameter_min/max (km, as double from the number's exact text), hazardous,
    approach_count, and from the first approach by position:
    close_approach_date, velocity_text, distance_text.  reason is 'valid' or
    the first of malformed, missing_field, bad_number, bad_date.
    """
    parsed = with_json_object(objects, F.col("_object_text"), "_v")
    v = F.col("_v")
    checks = {
        "object": v.isNotNull(),
        "k_name": json_kind(v, "$.name"),
        "k_min": json_kind(v, _KM + ".estimated_diameter_min"),
        "k_max": json_kind(v, _KM + ".estimated_diameter_max"),
        "k_hazard": json_kind(v, "$.is_potentially_hazardous_asteroid"),
        "k_approaches": json_kind(v, "$.close_approach_data"),
        "k_cad": json_kind(v, _FIRST + ".close_approach_date"),
        "k_vel": json_kind(v, _FIRST + ".relative_velocity.kilometers_per_second"),
        "k_dist": json_kind(v, _FIRST + ".miss_distance.kilometers"),
        "object_id": _typed(v, "$.id", "string"),
        "name": _typed(v, "$.name", "string"),
        "_min_text": _typed(v, _KM + ".estimated_diameter_min", "number"),
        "_max_text": _typed(v, _KM + ".estimated_diameter_max", "number"),
        "hazardous": _typed(v, "$.is_potentially_hazardous_asteroid", "boolean", "boolean"),
        "approach_count": F.coalesce(F.array_size(
            F.try_variant_get(v, "$.close_approach_data", "array<variant>")), F.lit(0)),
        "close_approach_date": _typed(v, _FIRST + ".close_approach_date", "string"),
        "velocity_text": _typed(v, _FIRST + ".relative_velocity.kilometers_per_second", "string"),
        "distance_text": _typed(v, _FIRST + ".miss_distance.kilometers", "string"),
    }
    typed = parse_once(parsed, **checks)

    def wrong(kind: str, expected: str) -> Column:
        c = F.col(kind)
        return c.isNotNull() & (c != "null") & (c != expected)

    def absent(kind: str) -> Column:
        return F.col(kind).isNull() | (F.col(kind) == "null")

    malformed = (~F.col("object") | wrong("k_name", "string") | wrong("k_min", "number")
                 | wrong("k_max", "number") | wrong("k_hazard", "boolean")
                 | wrong("k_approaches", "array") | wrong("k_cad", "string")
                 | wrong("k_vel", "string") | wrong("k_dist", "string"))
    missing = (absent("k_name") | absent("k_min") | absent("k_max") | absent("k_hazard")
               | (F.col("approach_count") == 0) | absent("k_cad") | absent("k_vel")
               | absent("k_dist"))
    bad_number = ~finite_decimal(F.col("velocity_text")) | ~finite_decimal(F.col("distance_text"))
    bad_date = ~calendar_date(F.col("close_approach_date"))
    reason = (F.when(malformed, F.lit("malformed")).when(missing, F.lit("missing_field"))
              .when(bad_number, F.lit("bad_number")).when(bad_date, F.lit("bad_date"))
              .otherwise(F.lit(VALID)))
    out = parse_once(typed, reason=reason,
                     diameter_min=F.col("_min_text").cast("double"),
                     diameter_max=F.col("_max_text").cast("double"))
    return out.drop("_v", *[c for c in checks if c.startswith("k_")], "object")


def feed_objects(responses: DataFrame) -> DataFrame:
    """Every object of every ok response, checked (copies of responses kept)."""
    return inspect_objects(explode_objects(explode_dates(with_fetch_status(responses))))
