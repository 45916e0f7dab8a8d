"""Numbering the rows of a large table in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from apsis.sinks.files import write_parquet


def number_rows(rows: DataFrame, group: str, order: str, folder: str) -> DataFrame:
    """Add each row's ``place`` in its group by ``order``, from 0, and the group's ``size``.

    Rows are sorted over range partitions, so a group of any size is spread; only
    one count per partition and group is needed to continue the numbers from one
    partition to the next.  What is sorted is written to ``folder``.
    """
    ordered = write_parquet(
        rows.repartitionByRange(group, order).sortWithinPartitions(group, order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")),
        f"{folder}/ordered")
    whole = Window.partitionBy(group)
    starts = write_parquet(
        ordered.groupBy(group, "_part").agg(F.min("_row").alias("first"), F.count(F.lit(1)).alias("n"))
        .select(group, "_part", F.sum("n").over(whole).alias("size"),
                (F.sum("n").over(whole.orderBy("_part")) - F.col("n") - F.col("first")).alias("_shift")),
        f"{folder}/starts")
    return ordered.join(starts, [group, "_part"]).withColumn("place", F.col("_row") + F.col("_shift")) \
        .drop("_part", "_row", "_shift")
