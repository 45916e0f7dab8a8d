"""The stored record table: Parquet snapshots with replay-safe batch writes.

Layout: ``<root>/version=<n>/_batch=<id>/part-*.parquet``.  Each write of a
micro-batch or job run goes to its own ``_batch`` partition with dynamic
partition overwrite, so writing the same batch twice leaves one copy.  A
merge writes a whole new version and readers take the highest one: Parquet
has no in-place MERGE, so a snapshot is how the table is rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from apsis.schemas import RECORD_COLUMNS, RECORD_TABLE


class RecordStore:
    def __init__(self, root: str, spark: SparkSession | None = None, schema=RECORD_TABLE):
        self.root = root.rstrip("/")
        self.schema = schema
        self._spark = spark

    @property
    def spark(self) -> SparkSession:
        return self._spark or SparkSession.getActiveSession()

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self) -> list[int]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("version="):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def _version_path(self, version: int) -> str:
        return f"{self.root}/version={version:06d}"

    def ensure(self) -> "RecordStore":
        """Create the table if it is absent; repeating it changes nothing."""
        if not self.versions():
            empty = self.spark.createDataFrame([], self.schema).withColumn(
                "_batch", F.lit("init"))
            empty.write.mode("ignore").partitionBy("_batch").parquet(self._version_path(0))
        return self

    def current_path(self) -> str:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no table at {self.root}; call ensure() first")
        return self._version_path(versions[-1])

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Add rows; a repeated ``batch_id`` replaces that batch's rows (replay-safe)."""
        batch = batch_id if batch_id is not None else f"run-{uuid.uuid4().hex}"
        (df.select(*self.schema.fieldNames()).withColumn("_batch", F.lit(str(batch)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_batch").parquet(self.current_path()))

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as the table's next version (it may read the current one)."""
        versions = self.versions()
        nxt = (versions[-1] + 1) if versions else 0
        (df.select(*self.schema.fieldNames()).withColumn("_batch", F.lit("snapshot"))
         .write.mode("errorifexists").partitionBy("_batch").parquet(self._version_path(nxt)))

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.current_path()).select(*self.schema.fieldNames())


def ensure_catalog_table(spark: SparkSession, database: str, table: str, location: str) -> None:
    """Register the stored table in the session catalog; safe to repeat."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RECORD_TABLE.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) "
              f"USING parquet LOCATION '{location}'")


def cassandra_writer_options(keyspace: str, table: str, **extra: str) -> dict[str, str]:
    """Options for ``df.write.format('org.apache.spark.sql.cassandra')``.

    The store is keyed by ``id``; with stable ids a repeated approach
    overwrites its row instead of adding one.
    """
    options = {"keyspace": keyspace, "table": table}
    options.update(extra)
    return options


def upsert_to_cassandra(records: DataFrame, keyspace: str, table: str, **extra: str) -> None:
    """Write records to a Cassandra table keyed by ``id`` (needs the connector)."""
    (records.write.format("org.apache.spark.sql.cassandra").mode("append")
     .options(**cassandra_writer_options(keyspace, table, **extra)).save())


def latest_per_id(records: DataFrame, *order: str) -> DataFrame:
    """One record per ``id``: of repeats, the one that comes last by the ``order`` columns."""
    values = [c for c in RECORD_COLUMNS if c != "id"]
    return (records.groupBy("id").agg(F.max_by(F.struct(*values), F.struct(*order)).alias("latest"))
            .select("id", *[F.col("latest")[c].alias(c) for c in values]))


def upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """``stored`` with the rows of ``incoming`` added, or put in place of those with the same id."""
    return stored.join(incoming.select("id"), "id", "left_anti").unionByName(incoming)
