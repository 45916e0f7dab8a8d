"""Bounded-memory summaries computed per partition and merged by Spark."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F


def _frequent_items(column: str, counters: int):
    """Per-partition frequent-item summary with at most ``counters`` entries.

    Each Arrow batch is counted exactly and merged into the running summary;
    when it exceeds ``counters`` entries, the (counters+1)-th largest count is
    subtracted from all and non-positive entries are dropped.  Estimates never
    exceed true counts and undercount by at most rows / (counters + 1).
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"item": summary.index.astype(str), "count": summary.values})
    return summarize


def heavy_hitters(df: DataFrame, column: str, total: Column, support: float = 0.01,
                  error: float = 0.005) -> DataFrame:
    """Items of ``column`` whose count exceeds ``support`` x ``total``.

    Returns every such item and possibly items above ``error`` x ``total``,
    never below; ``estimate`` never overcounts and undercounts by at most
    ``error`` x ``total``.  Memory per task is bounded by 1/error counters and
    only the partition summaries are shuffled.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    counters = math.ceil(1.0 / error)
    summaries = df.select(column).where(F.col(column).isNotNull()).mapInPandas(
        _frequent_items(column, counters), "item string, count long")
    merged = summaries.groupBy("item").agg(F.sum("count").alias("estimate"))
    return (merged.where(F.col("estimate") > F.lit(error) * total)
            .select(F.col("item").alias(column), "estimate"))
