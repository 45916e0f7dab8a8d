"""Parquet tables that last from run to run and grow by commits.

A commit writes its rows first, to a folder of its own, and then its *entries*,
in one file.  Rows count only once the entries of their commit are there, so a
job that dies in between leaves nothing that a reader sees and can simply be run
again.  What an entry says is up to the table: which offsets a run has taken, how
far a consumer has read, or which dates the commit holds in full.

One writer at a time is assumed, as with one scheduled job per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F


class CommittedTable:
    """``rows`` and ``entries`` are the DDL of what is stored and of what a commit says about it.

    Rows may be laid out in folders by the columns of ``partition_by``.
    """

    def __init__(self, spark: SparkSession, root: str, rows: str, entries: str, partition_by: tuple[str, ...] = ()):
        self.spark, self.root, self._partition_by = spark, root.rstrip("/"), partition_by
        self._schemas = {"rows": f"{rows}, commit string",
                         "entries": f"{entries}, commit string, committed_at timestamp"}
        for part, schema in self._schemas.items():
            # Leaves an existing table as it is.
            spark.createDataFrame([], schema).write.mode("ignore").partitionBy("commit").parquet(f"{self.root}/{part}")

    def _read(self, part: str) -> DataFrame:
        return self.spark.read.schema(self._schemas[part]).parquet(f"{self.root}/{part}")

    def entries(self) -> DataFrame:
        return self._read("entries")

    def rows(self) -> DataFrame:
        """All committed rows, with the ``commit`` that wrote them."""
        return self._read("rows").join(self.entries().select("commit").distinct(), "commit", "left_semi")

    def latest(self, key: str) -> DataFrame:
        """Rows of a table whose entries name the values of ``key`` that their commit holds in full."""
        newest = self.entries().groupBy(key).agg(F.max("commit").alias("commit"))
        return self._read("rows").join(newest, [key, "commit"], "left_semi").drop("commit")

    def commit(self, rows: DataFrame, entries_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Write ``rows`` and then the entries that ``entries_of`` derives from what was written."""
        last = self.entries().agg(F.max("commit")).first()[0]
        number = int(last.split("-")[0]) + 1 if last else 0
        commit = f"{number:012d}-{uuid.uuid4().hex[:12]}"
        names = self._read("rows").drop("commit").columns
        rows.select(*names).write.mode("append").partitionBy(*self._partition_by) \
            .parquet(f"{self.root}/rows/commit={commit}")
        written = self._read("rows").where(F.col("commit") == commit).drop("commit")
        entries = entries_of(written).withColumn("committed_at", F.current_timestamp())
        entries.select(*self._read("entries").drop("commit").columns).coalesce(1) \
            .write.mode("append").parquet(f"{self.root}/entries/commit={commit}")
        return written
