"""Each row next to the one before it in a total order, without a global window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from apsis.sinks.files import write_parquet


def with_previous(rows: DataFrame, order: list[str], name: str, folder: str) -> DataFrame:
    """Add ``name``: the row before this one by ``order`` as a struct, null for the very first.

    Rows are sorted over range partitions, so however many share their first sort
    column, they spread over tasks.  Only the last row of each partition is carried
    to the next one.
    """
    columns = F.struct(*rows.columns)
    ordered = write_parquet(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place")), folder)
    last = ordered.groupBy("_part").agg(F.max_by(columns, "_place").alias("_last"))
    carried = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_carried"))
    inside = F.lag(columns).over(Window.partitionBy("_part").orderBy("_place"))
    return ordered.withColumn(name, inside).join(carried, "_part").withColumn(
        name, F.coalesce(name, "_carried")).drop("_part", "_place", "_carried")
