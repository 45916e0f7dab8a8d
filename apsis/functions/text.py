"""Checks and conversions of number and date texts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A plain decimal number, optionally signed and with an exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A calendar date written yyyy-MM-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_INF = float("inf")


def finite_decimal(text: Column) -> Column:
    """True when ``text`` is a finite decimal number; false otherwise (never null).

    'n/a', 'NaN', 'Infinity' and numbers too large for a double are refused.
    """
    as_double = text.try_cast("double")
    ok = (text.rlike(DECIMAL_PATTERN) & as_double.isNotNull() & ~F.isnan(as_double)
          & (F.abs(as_double) < F.lit(_INF)))
    return F.coalesce(ok, F.lit(False))


def calendar_date(text: Column) -> Column:
    """True when ``text`` is a real calendar date written yyyy-MM-dd (never null)."""
    ok = text.rlike(DATE_PATTERN) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    return F.coalesce(ok, F.lit(False))


def to_float(text: Column) -> Column:
    """The 32-bit float nearest the decimal ``text`` (a single rounding step)."""
    return text.try_cast("float")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
