"""Row keys that stay the same however often a table is read."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, functions as F

from apsis.session import job_dir
from apsis.sinks.files import write_parquet


def with_source(table: DataFrame, name: str = "source") -> DataFrame:
    """Add ``name``, the place of each row in the Parquet files that ``table`` was read from.

    Ids may be repeated or missing, and row numbers that Spark draws while reading
    change with the number of cores.  A table that was not read from files is
    written first.  A column that has this name is replaced.
    """
    source = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return table.withColumn(name, source)
    except AnalysisException:
        return write_parquet(table, job_dir(table.sparkSession, "rows")).withColumn(name, source)
