"""Landed Parquet tables, one file or folder per table name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before a CPU-heavy narrow stage.

    A large table arrives in many scan splits and is left alone.  A table
    stored as one Parquet row group is a single split, and would run its
    JSON checks in one task; it is dealt round-robin to the cluster's
    default parallelism first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_for_parsing(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """Read the columns a parsing job needs, spread over all cores."""
    df = read_table(spark, base, name)
    return spread(df.select(*columns) if columns else df)
