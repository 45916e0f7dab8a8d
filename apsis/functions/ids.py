"""Record ids: stable ones from the natural key, random ones per row."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def stable_id(date: Column, name: Column, close_approach_date: Column) -> Column:
    """UUID-shaped id from SHA-256 of 'date|name|close_approach_date'.

    The first 32 lower-case hex digits, laid out 8-4-4-4-12.  Null when any
    part is null, so that a partial key never collides with a full one.
    """
    digest = F.sha2(F.concat_ws("|", date, name, close_approach_date), 256)
    shaped = F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4),
                         F.substring(digest, 13, 4), F.substring(digest, 17, 4),
                         F.substring(digest, 21, 12))
    return F.when(date.isNotNull() & name.isNotNull() & close_approach_date.isNotNull(), shaped)


def random_id() -> Column:
    """A fresh version-4 UUID per row (not stable across recomputation)."""
    return F.expr("uuid()")
