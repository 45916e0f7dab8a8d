"""Python work on long texts, a few rows at a time.

Spark hands over thousands of rows in one Arrow batch.  Strings and results are
made for a small part of it at once, so a worker's memory stays near the size of
the batch itself, and columns that only pass through are never converted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa

ROWS = 256


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in turn, at most ``rows`` together."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def with_columns(batch: pa.RecordBatch, kept: list[str], found: pd.DataFrame) -> pa.RecordBatch:
    """The ``kept`` columns of ``batch`` as they are, then those of ``found``."""
    added = [pa.array(found[c], from_pandas=True) for c in found]
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added], [*kept, *found])
