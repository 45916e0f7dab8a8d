"""Which texts count as one JSON object.  All texts are made up for the test."""

from apsis.operators.feed import with_fetch_status
from apsis.operators.messages import inspect_messages

GOOD = '{"id": "x", "Date": "2024-01-02"}'


def test_message_must_be_one_object(spark):
    texts = {GOOD: True, GOOD + "\n": True, "\t" + GOOD: True, GOOD + ' {"a":1}': False,
             GOOD + " junk}": False, GOOD + ',{"a":1}': False, GOOD + "]": False, GOOD[:-1]: False,
             "[1]": False, "": False, GOOD + ",1]": False, GOOD + ",1] junk": False}
    rows = spark.createDataFrame([(t.encode(),) for t in texts], "value binary")
    got = {r.raw_text: r.is_object for r in inspect_messages(rows).select("raw_text", "is_object").collect()}
    assert got == texts


def test_body_must_be_one_object_with_a_date_map(spark):
    body = '{"near_earth_objects": {"2024-01-02": []}}'
    bodies = {body: "ok", body + "\n": "ok", body + " junk}": "malformed", body[:-1]: "malformed",
              body.replace('"', "'"): "malformed", "{}": "empty", body + ',"a":{}': "malformed",
              body + ',"last":1} junk': "malformed", body + ",1]": "malformed", f"[{body}]": "malformed",
              '{"near_earth_objects": "{\\"2024-01-02\\": []}"}': "empty"}
    rows = spark.createDataFrame([(200, b) for b in bodies], "http_status int, body string")
    assert {r.body: r.status for r in with_fetch_status(rows).collect()} == bodies
