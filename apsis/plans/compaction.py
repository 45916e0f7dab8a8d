"""Rewrite the stored table's many small files into date partitions of a target size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from apsis.functions.text import calendar_date
from apsis.schemas import RECORD_COLUMNS
from apsis.session import job_dir
from apsis.sinks.files import write_parquet
from apsis.sources.tables import read_table

TARGET_BYTES = 128 << 20


def date_folder(date: Column) -> Column:
    """A folder name for a date text: the date itself, or one of its own for any other text or null.

    Folder names cannot tell null from an empty text, nor hold any text; the column
    itself is therefore stored in the files as well.
    """
    return (F.when(date.isNull(), "none").when(calendar_date(date), date)
            .otherwise(F.concat(F.lit("text-"), F.substring(F.sha2(date, 256), 1, 32))))


def stored_bytes(table: DataFrame) -> int:
    """Bytes of the files that hold ``table``."""
    files = table.select("_metadata.file_path", "_metadata.file_size").distinct()
    return files.agg(F.sum("file_size")).first()[0] or 0


def compact_records(records: DataFrame, out: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Write ``records`` to the new folder ``out`` by date, in files of about ``target_bytes``.

    A date takes as many files as its share of the bytes needs: one if it is small,
    and equal shares of its rows otherwise.  The old files are left alone.  Readers
    should move to ``out`` when this returns: only then is it complete.
    """
    keyed = records.select(*RECORD_COLUMNS, date_folder(F.col("date")).alias("day"))
    per_day = write_parquet(keyed.groupBy("day").count(), f"{out}-plan")
    row_bytes = stored_bytes(records) / max(1, per_day.agg(F.sum("count")).first()[0] or 0)
    files = F.greatest(F.lit(1), F.ceil(F.col("count") * row_bytes / target_bytes)).cast("int")
    large = per_day.select("day", files.alias("files")).where("files > 1")
    share = F.pmod(F.xxhash64("id"), F.coalesce("files", F.lit(1)))
    shared = keyed.join(large, "day", "left").withColumn("share", share).drop("files")
    laid_out = shared.repartition("day", "share").sortWithinPartitions("day", "share", "name").drop("share")
    # A task may get several shares of a date; the limit, with room for uneven shares, keeps their files apart.
    most_rows = int(1.2 * target_bytes / row_bytes) + 1 if row_bytes else None
    return write_parquet(laid_out, out, mode="errorifexists", partition_by=["day"],
                         max_records_per_file=most_rows).select(*RECORD_COLUMNS)


def record_store_compaction(spark: SparkSession, base: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """The whole stored table, rewritten by date and read back."""
    return compact_records(read_table(spark, base, "neo_records"), f"{job_dir(spark, 'compact')}/records", target_bytes)
