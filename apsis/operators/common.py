"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from apsis.functions.json_values import object_only, parse_enclosed


def parse_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a generator, so that Catalyst cannot copy
    them into pushed-down filters or collapsed projections."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def with_json_object(df: DataFrame, text: Column, out: str) -> DataFrame:
    """Add ``out``: the VARIANT of ``text`` when it is one complete JSON object.

    The text is parsed exactly once per row; the object test reads the
    parsed value.
    """
    parsed = parse_once(df, _pj=parse_enclosed(text))
    checked = parse_once(parsed, **{out: object_only(F.col("_pj"), text)})
    return checked.drop("_pj")
