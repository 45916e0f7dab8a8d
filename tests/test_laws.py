"""Queries without one fixed answer, checked by the laws their results must obey."""

from __future__ import annotations

import json
import math
import struct

import pytest

from apsis.plans import approaches, records
from apsis.plans.approaches_sql import CURRENT


def _f32(x):
    return None if x is None else struct.unpack("f", struct.pack("f", x))[0]


def test_quantiles_within_rank_error(spark, base, duck):
    values = {}
    for month, miss in duck.execute(CURRENT + " SELECT month, CAST(miss_distance AS DOUBLE) FROM cur").fetchall():
        values.setdefault(month, []).append(miss)
    got = approaches.approx_miss_distance_quantiles(spark, base).collect()
    assert {r["month"] for r in got} == set(values)
    for r in got:
        xs = sorted(values[r["month"]])
        n = len(xs)
        for q, col in ((0.5, "p50_km"), (0.9, "p90_km"), (0.99, "p99_km")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_encoded_records_read_back(spark, base):
    stored = {r["id"]: r for r in spark.read.parquet(f"{base}/neo_records.parquet").collect()
              if r["date"] is not None and r["name"] is not None
              and r["close_approach_date"] is not None}
    encoded = records.encode_records_as_messages(spark, base).collect()
    assert len(encoded) == len(stored)
    keys = {"id", "Date", "Name", "Estimated Diameter (km)", "Is Potentially Hazardous",
            "Close Approach Date", "Relative Velocity (km/s)", "Miss Distance (km)"}
    for row in encoded:
        msg = json.loads(bytes(row["value"]).decode("utf-8"))
        rec = stored[row["record_id"]]
        assert set(msg) == keys and msg["id"] == rec["id"]
        assert (msg["Date"], msg["Name"], msg["Close Approach Date"]) == (
            rec["date"], rec["name"], rec["close_approach_date"])
        assert msg["Is Potentially Hazardous"] == rec["is_potentially_hazardous"]
        for key, col in (("Relative Velocity (km/s)", "relative_velocity"),
                         ("Miss Distance (km)", "miss_distance")):
            value = rec[col]
            if value is None or not math.isfinite(value):
                assert msg[key] is None
            else:
                assert _f32(float(msg[key])) == value
        diam = msg["Estimated Diameter (km)"]
        for key, col in (("min", "estimated_diameter_min"), ("max", "estimated_diameter_max")):
            value = rec[col]
            if value is None or not math.isfinite(value):
                assert diam[key] is None
            else:
                assert _f32(diam[key]) == value


def test_cleaned_table_keeps_one_stored_row_per_key(spark, base, duck):
    from apsis.plans.messages_sql import STABLE_ID

    stored = {}
    for row in duck.execute("""
            SELECT date, name, close_approach_date, estimated_diameter_min, estimated_diameter_max,
                   is_potentially_hazardous, relative_velocity, miss_distance, """ + STABLE_ID + """
            FROM neo_records
            WHERE date IS NOT NULL AND name IS NOT NULL AND close_approach_date IS NOT NULL
            """).fetchall():
        stored.setdefault(row[:3], []).append(row[3:])
    got = records.dedup_stored_records(spark, base).collect()
    assert len(got) == len(stored)
    for r in got:
        key = (r["date"], r["name"], r["close_approach_date"])
        copies = stored[key]
        assert r["copies"] == len(copies) and r["id"] == copies[0][-1]
        values = (r["estimated_diameter_min"], r["estimated_diameter_max"],
                  r["is_potentially_hazardous"], r["relative_velocity"], r["miss_distance"])
        assert any(all(a == b or (a != a and b != b) for a, b in zip(values, c[:-1]))
                   for c in copies)


def _norm_row(values):
    from tests.conftest import _norm
    return [_norm(v) for v in values]
