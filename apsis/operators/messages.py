"""Validate and conform producer messages read from the topic.

A producer message is a UTF-8 JSON object with the keys 'Date', 'Name',
'Estimated Diameter (km)' {'min', 'max'}, 'Is Potentially Hazardous',
'Close Approach Date', 'Relative Velocity (km/s)' and 'Miss Distance (km)'
(the last two as quoted numbers).  ``inspect_messages`` parses each value once
and adds, per row, the first failing reason (or 'valid') and the conformed
flat-record fields.  Every step is a narrow projection, so it works the same
on a batch DataFrame and on a streaming one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from apsis.functions.ids import stable_id
from apsis.functions.json_values import kind_of, object_only, parse_enclosed, struct_type, top_level
from apsis.operators.common import parse_once
from apsis.functions.text import calendar_date, finite_decimal, to_float
from apsis.schemas import MESSAGE_ID, NATURAL_KEY, RECORD_FIELDS, VALID

# (output field, JSON key) of the producer's string and boolean fields.
_STRING_FIELDS = [("date", "Date"), ("name", "Name"), ("close_approach_date", "Close Approach Date"),
                  ("velocity_text", "Relative Velocity (km/s)"),
                  ("distance_text", "Miss Distance (km)")]
_DIAMETER_KEY = "Estimated Diameter (km)"
_HAZARD_KEY = "Is Potentially Hazardous"

# Columns added by inspect_messages.
INSPECTED = ["raw_text", "is_object", "reason", "message_id"] + RECORD_FIELDS


def _wrong_type(kind: Column, expected: str) -> Column:
    return kind.isNotNull() & (kind != "null") & (kind != expected)


def _absent(kind: Column) -> Column:
    return kind.isNull() | (kind == "null")


def inspect_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the message checks and conformed fields to each topic row.

    Added columns: raw_text (value as UTF-8, invalid bytes replaced), is_object
    (value is UTF-8 text of a JSON object), reason ('valid' or the first
    failing of malformed, missing_field, bad_number, bad_date), message_id
    (the producer's 'id' string) and the eight flat-record fields, each null
    unless its source key holds the right JSON type and a readable value.
    """
    text = F.col(value_col).cast("string")
    enclosed = parse_once(messages, _text=text, _enclosed=parse_enclosed(F.try_validate_utf8(text)))
    parsed = parse_once(enclosed, _pj=object_only(F.col("_enclosed"), F.col("_text"))).drop("_enclosed")
    pj = F.col("_pj")
    # One traversal gives every top-level value as a small VARIANT; a second
    # casts them all to their target types (a mistyped field becomes null).
    values = {key: "string" for _, key in _STRING_FIELDS}
    values.update({"id": "string", _HAZARD_KEY: "boolean",
                   _DIAMETER_KEY: "struct<min: string, max: string>"})
    fields = parse_once(
        parsed,
        _f=top_level(pj, [k for _, k in _STRING_FIELDS] + ["id", _HAZARD_KEY, _DIAMETER_KEY]),
        _x=F.try_variant_get(pj, "$", struct_type(values)),
    ).drop("_pj")
    f = F.col("_f")
    diameter = F.try_variant_get(f[_DIAMETER_KEY], "$", struct_type({"min": "variant",
                                                                     "max": "variant"}))
    keys = {**dict(_STRING_FIELDS), "hazard": _HAZARD_KEY, "diameter": _DIAMETER_KEY, "id": "id"}
    typed = parse_once(
        fields,
        _is_object=f.isNotNull(),
        _diameter=diameter,
        **{"_t_" + name: F.schema_of_variant(f[key]) for name, key in keys.items()},
        **{"_s_" + out: F.col("_x")[key] for out, key in _STRING_FIELDS},
        _s_min=F.col("_x")[_DIAMETER_KEY]["min"],
        _s_max=F.col("_x")[_DIAMETER_KEY]["max"],
        _b_hazard=F.col("_x")[_HAZARD_KEY],
        _s_id=F.col("_x")["id"],
    ).drop("_f", "_x")
    typed = parse_once(typed, _t_min=F.schema_of_variant(F.col("_diameter")["min"]),
                       _t_max=F.schema_of_variant(F.col("_diameter")["max"])).drop("_diameter")
    # A kind tests its schema several times, so the schemas are ready before.
    typed = parse_once(typed, **{"_k_" + name: kind_of(F.col("_t_" + name)) for name in [*keys, "min", "max"]})
    k = {name: F.col("_k_" + name) for name in [*keys, "min", "max"]}

    def typed_string(out: str) -> Column:
        return F.when(k[out] == "string", F.col("_s_" + out))

    velocity_text, distance_text = typed_string("velocity_text"), typed_string("distance_text")
    date, cad = typed_string("date"), typed_string("close_approach_date")
    string_kinds = [k[out] for out, _ in _STRING_FIELDS]
    malformed = (~F.col("_is_object")
                 | F.greatest(*[_wrong_type(c, "string") for c in string_kinds],
                              _wrong_type(k["hazard"], "boolean"),
                              _wrong_type(k["diameter"], "object"),
                              _wrong_type(k["min"], "number"), _wrong_type(k["max"], "number")))
    missing = F.greatest(*[_absent(c) for c in string_kinds], _absent(k["hazard"]),
                         _absent(k["diameter"]), _absent(k["min"]), _absent(k["max"]))
    # Each step is compiled on its own; the JVM only interprets very long methods.
    checked = parse_once(typed, _velocity_ok=finite_decimal(velocity_text), _distance_ok=finite_decimal(distance_text))
    checked = parse_once(checked, _dates_ok=calendar_date(date) & calendar_date(cad))
    checked = parse_once(checked, _malformed=malformed, _missing=missing)
    reason = (F.when(F.col("_malformed"), F.lit("malformed")).when(F.col("_missing"), F.lit("missing_field"))
              .when(~(F.col("_velocity_ok") & F.col("_distance_ok")), F.lit("bad_number"))
              .when(~F.col("_dates_ok"), F.lit("bad_date"))
              .otherwise(F.lit(VALID)))
    checked = parse_once(
        checked,
        raw_text=F.make_valid_utf8(F.col("_text")),
        is_object=F.col("_is_object"),
        reason=reason,
        message_id=F.when(k["id"] == "string", F.col("_s_id")),
        date=date,
        name=typed_string("name"),
        estimated_diameter_min=to_float(F.when(k["min"] == "number", F.col("_s_min"))),
        estimated_diameter_max=to_float(F.when(k["max"] == "number", F.col("_s_max"))),
        is_potentially_hazardous=F.when(k["hazard"] == "boolean", F.col("_b_hazard")),
        close_approach_date=cad,
        relative_velocity=F.when(F.col("_velocity_ok"), to_float(velocity_text)),
        miss_distance=F.when(F.col("_distance_ok"), to_float(distance_text)),
    )
    return checked.select(*messages.columns, *INSPECTED)


def distinct_messages(df: DataFrame, *columns: str) -> DataFrame:
    """One row per message, keeping ``columns`` besides the message id.

    Landed copies share (topic, partition, offset) and are identical rows, so
    a plain distinct over the projected columns removes them.  It plans as a
    hash aggregate with map-side combining (no sort, no per-key buffers), and
    any row filter placed before it shrinks the shuffle.
    """
    return df.select(*MESSAGE_ID, *columns).distinct()


def valid_messages(inspected: DataFrame, *columns: str) -> DataFrame:
    """Valid messages, one row each."""
    return distinct_messages(inspected.where(F.col("reason") == VALID), *columns)


def rejected_messages(inspected: DataFrame) -> DataFrame:
    """Invalid messages, one row each, with their reason and raw text."""
    return distinct_messages(inspected.where(F.col("reason") != VALID), "reason", "raw_text")


def with_stable_id(df: DataFrame) -> DataFrame:
    """Prefix the stable id of the natural key."""
    return df.select(stable_id(*[F.col(c) for c in NATURAL_KEY]).alias("id"), *df.columns)


def as_records(inspected: DataFrame) -> DataFrame:
    """The stored-table form of conformed messages: stable id and eight fields."""
    return inspected.select(stable_id(*[F.col(c) for c in NATURAL_KEY]).alias("id"),
                            *RECORD_FIELDS)
