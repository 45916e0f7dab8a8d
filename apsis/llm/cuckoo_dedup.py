"""Exact deduplication with a cuckoo filter over live text digests.

The filter answers most lookups from one-byte-pair fingerprints; a hit is
verified against the full digests kept in the same bucket, so a fingerprint
collision never merges two texts.  Digests can be deleted again, and a full
table doubles and is refilled from its stored keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from apsis.session import job_dir
from apsis.sinks.files import write_parquet
from apsis.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SLOTS = 4
MAX_KICKS = 200
INDEX_DIGESTS = 250_000


class CuckooIndex:
    """Maps live digests (at least 16 bytes) to values."""

    def __init__(self, buckets: int = 1024):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints: list[list[int]] = [[] for _ in range(buckets)]
        self.content: list[list[tuple]] = [[] for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little")
        home = int.from_bytes(digest[2:10], "little") & self.mask
        return mark, home, self._other(home, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark * 0x5BD1E995 + 1) & self.mask)

    def _find(self, digest: bytes) -> tuple[int, int] | None:
        mark, *buckets = self._places(digest)
        for bucket in buckets:
            if mark in self.prints[bucket]:
                for slot, (stored, _) in enumerate(self.content[bucket]):
                    if stored == digest:
                        return bucket, slot
        return None

    def get(self, digest: bytes):
        at = self._find(digest)
        return self.content[at[0]][at[1]][1] if at else None

    def put(self, digest: bytes, value) -> None:
        """Insert a digest, or replace the value of a live one."""
        at = self._find(digest)
        if at:
            self.content[at[0]][at[1]] = (digest, value)
            return
        entry = (digest, value)
        mark, bucket, spare = self._places(digest)
        if len(self.prints[bucket]) >= SLOTS:
            bucket = spare
        for kick in range(MAX_KICKS):
            self.prints[bucket].append(mark)
            self.content[bucket].append(entry)
            if len(self.prints[bucket]) <= SLOTS:
                return
            out = kick % SLOTS
            mark, entry = self.prints[bucket].pop(out), self.content[bucket].pop(out)
            bucket = self._other(bucket, mark)
        self._resize(entry)

    def _resize(self, homeless: tuple) -> None:
        entries = [*self.items(), homeless]
        self._clear(2 * (self.mask + 1))
        for digest, value in entries:
            self.put(digest, value)

    def delete(self, digest: bytes) -> bool:
        at = self._find(digest)
        if at:
            self.prints[at[0]].pop(at[1])
            self.content[at[0]].pop(at[1])
        return bool(at)

    def items(self) -> Iterator[tuple]:
        for bucket in self.content:
            yield from bucket


def normalised_digest(text: str) -> Column:
    """SHA-256 of the text with A-Z lower-cased; null counts as empty."""
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.unhex(F.sha2(plain.cast("binary"), 256))


def index_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Total the partial groups of each digest in one partition's index."""
    index = CuckooIndex()
    for batch in batches:
        for digest, top, size in zip(batch.digest, batch.top, batch.size_):
            live = index.get(digest)
            if live:
                known = [t for t in (live[0], top) if not pd.isna(t)]
                top, size = max(known, default=None), size + live[1]
            index.put(digest, (top, size))
    rows = []
    for digest, (top, size) in index.items():
        rows.append((digest, None if pd.isna(top) else int(top), size))
        if len(rows) == 10000:
            yield pd.DataFrame(rows, columns=["digest", "keep_id", "group_size"]).astype({"keep_id": "Int64"})
            rows = []
    yield pd.DataFrame(rows, columns=["digest", "keep_id", "group_size"]).astype({"keep_id": "Int64"})


def find_copies(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the largest doc_id stays, with every row that has that id; a
    group without any id keeps its rows.  Texts are read once.
    """
    digests = write_parquet(documents.select("doc_id", normalised_digest("text").alias("digest")),
                            job_dir(documents.sparkSession, "digests"))
    return find_digest_copies(digests).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def find_digest_copies(digests: DataFrame, salts: int = 256) -> DataFrame:
    """Add keep_id, group_size and kept to rows of (doc_id, digest, ...).

    A large group is split over ``salts`` parts that are counted before they meet, so
    that no task holds it.  The number of indexes follows the number of rows: each
    holds about INDEX_DIGESTS of them, whatever the size of the table.
    """
    # One exchange by (digest, part) serves the counts and the join back.
    rows = digests.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int")) \
        .repartition("digest", "part")
    parts = rows.groupBy("digest", "part").agg(F.max("doc_id").alias("top"),
                                               F.count(F.lit(1)).alias("size_"))
    indexes = max(digests.sparkSession.sparkContext.defaultParallelism, digests.count() // INDEX_DIGESTS)
    totals = parts.repartition(indexes, "digest").select("digest", "top", "size_").mapInPandas(
        index_groups, "digest binary, keep_id long, group_size long")
    placed = parts.select("digest", "part").join(totals, "digest")
    return rows.join(placed, ["digest", "part"]).drop("part").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents, and the row of each that stays."""
    return find_copies(read_table(spark, folder, "documents").select("doc_id", "text"))
