"""Column functions: JSON type checks, number and date texts, ids and dates."""

from apsis.functions.ids import random_id, stable_id
from apsis.functions.json_values import (boolean_at, json_kind, number_text_at, object_only,
                                         parse_object, string_at)
from apsis.functions.text import calendar_date, finite_decimal, to_float, utc_date

__all__ = ["random_id", "stable_id", "boolean_at", "json_kind", "number_text_at",
           "object_only", "parse_object", "string_at", "calendar_date", "finite_decimal", "to_float",
           "utc_date"]
