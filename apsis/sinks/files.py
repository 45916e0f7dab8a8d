"""Parquet writes that hand back a DataFrame read from what was written.

Reading back cuts the lineage: the result no longer depends on recomputing
non-deterministic steps (random ids) or re-reading the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, mode: str = "append",
                  partition_by: list[str] | None = None,
                  max_records_per_file: int | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
