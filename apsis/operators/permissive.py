"""A plain parse of topic values against the fixed flat-record schema.

Each value is read as UTF-8 text and, when it is a JSON object, each of the
eight flat-record fields takes the value of the key with exactly that name
and the right JSON type: strings for the dates and the name, numbers for the
four measures (narrowed to 32-bit floats), a boolean for the hazard flag.
Anything else is null.  Producer-shaped messages use other key names, so
they come out as eight nulls: a direct parse cannot read them, which is
why messages go through the conforming step before they are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from apsis.functions.json_values import boolean_at, key_path, number_text_at, string_at
from apsis.functions.text import to_float
from apsis.operators.common import with_json_object
from apsis.schemas import FLAT_RECORD, MESSAGE_ID
from pyspark.sql import types as T


def parse_flat_record(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per topic row (copies included): its id and the eight fields."""
    text = F.make_valid_utf8(F.col(value_col).cast("string"))
    parsed = with_json_object(messages.select(*MESSAGE_ID, value_col), text, "_v")
    v = F.col("_v")
    fields = []
    for field in FLAT_RECORD.fields:
        path = key_path(field.name)
        if isinstance(field.dataType, T.StringType):
            fields.append(string_at(v, path).alias(field.name))
        elif isinstance(field.dataType, T.BooleanType):
            fields.append(boolean_at(v, path).alias(field.name))
        else:
            fields.append(to_float(number_text_at(v, path)).alias(field.name))
    return parsed.select(*MESSAGE_ID, *fields)
