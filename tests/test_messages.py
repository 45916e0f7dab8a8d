"""Message checks and topic reports, compared with independent DuckDB SQL."""

from __future__ import annotations

import pytest

from apsis.operators.messages import inspect_messages


def _values(spark, *values):
    rows = [(None if v is None else (v if isinstance(v, bytes) else v.encode()), "t", 0, i)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")


GOOD = ('{"id": "x", "Date": "2024-09-27", "Name": "(2024 SY2)", '
        '"Estimated Diameter (km)": {"min": 0.0173362426, "max": 0.038765017}, '
        '"Is Potentially Hazardous": false, "Close Approach Date": "2024-09-27", '
        '"Relative Velocity (km/s)": "8.7240830597", "Miss Distance (km)": "7580603.623832072"}')


def test_golden_record(spark):
    row = inspect_messages(_values(spark, GOOD)).collect()[0]
    assert row.reason == "valid"
    assert (row.date, row.name, row.close_approach_date) == ("2024-09-27", "(2024 SY2)", "2024-09-27")
    assert row.estimated_diameter_min == pytest.approx(0.017336241900920868, rel=0, abs=1e-12)
    assert row.estimated_diameter_max == pytest.approx(0.038765016943216324, rel=0, abs=1e-12)
    assert row.relative_velocity == pytest.approx(8.724082946777344, rel=0, abs=1e-12)
    assert row.miss_distance == 7580603.5
    assert row.is_potentially_hazardous is False


def test_reject_reasons_in_order(spark):
    # Deliberately damaged messages, made up for the test.
    cases = {
        None: "malformed",
        "": "malformed",
        b'{"Date": "\xff\xfe"}': "malformed",
        GOOD[:40]: "malformed",
        "[1, 2]": "malformed",
        GOOD.replace('"min": 0.0173362426', '"min": "bad"'): "malformed",
        GOOD.replace('"Name": "(2024 SY2)", ', ''): "missing_field",
        GOOD.replace('"Name": "(2024 SY2)"', '"Name": null'): "missing_field",
        GOOD.replace('"8.7240830597"', '"n/a"'): "bad_number",
        GOOD.replace('"8.7240830597"', '"NaN"'): "bad_number",
        GOOD.replace('"7580603.623832072"', '"Infinity"'): "bad_number",
        GOOD.replace('"Date": "2024-09-27"', '"Date": "2024-02-30"'): "bad_date",
        GOOD.replace('"Close Approach Date": "2024-09-27"', '"Close Approach Date": "2024-09"'): "bad_date",
        GOOD.replace('"Date"', '"DATE"'): "missing_field",
        GOOD.replace('"Name": "(2024 SY2)"', '"Name": {"a": 1}'): "malformed",
        GOOD.replace('"Name": "(2024 SY2)"', '"Name": 5'): "malformed",
        GOOD.replace('false', '"false"'): "malformed",
        GOOD.replace('"8.7240830597"', '8.7240830597'): "malformed",
        GOOD + " trailing": "malformed",
        GOOD.replace('"id": "x"', '"id": "x", "ID": 5'): "valid",
    }
    got = [r.reason for r in inspect_messages(_values(spark, *cases)).orderBy("offset").collect()]
    assert got == list(cases.values())


def test_quoted_name_and_non_ascii_survive(spark):
    name = '(2024 "Δ" AB)'
    text = GOOD.replace('"(2024 SY2)"', '"(2024 \\"Δ\\" AB)"')
    row = inspect_messages(_values(spark, text)).collect()[0]
    assert row.reason == "valid" and row.name == name


def test_permissive_parse_of_producer_messages_is_all_null(spark):
    flat = ('{"date": "2024-09-27", "name": "n", "estimated_diameter_min": 0.5, '
            '"relative_velocity": "8.7", "is_potentially_hazardous": true}')
    from apsis.operators.permissive import parse_flat_record
    rows = parse_flat_record(_values(spark, GOOD, flat)).orderBy("offset").collect()
    assert all(v is None for v in list(rows[0])[3:])
    assert rows[1].date == "2024-09-27" and rows[1].estimated_diameter_min == 0.5
    assert rows[1].relative_velocity is None and rows[1].is_potentially_hazardous is True
