"""Token ids stored as patched frame-of-reference blocks.

A block subtracts its minimum from up to 1,024 ids and packs the rest at the
width that most of them fit; ids that need more bits are listed as
exceptions.  A document's payload starts with the byte offsets of its blocks,
so any block can be read alone.  Payloads are rows of a Parquet table in
ascending document order, which any Spark storage can hold.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from apsis.llm.token_ids import TokenIds, default_vocabulary
from apsis.session import job_dir
from apsis.sinks.files import write_parquet
from apsis.sources.tables import read_table

BLOCK = 1024
PERCENTILE = 95
HEADER = struct.Struct("<IHBH")  # minimum, ids, bits per id, exceptions


def pack_block(ids: np.ndarray) -> bytes:
    low = int(ids.min())
    rest = (ids - low).astype("<u4")
    width = int(np.partition(rest, at := (len(rest) - 1) * PERCENTILE // 100)[at]).bit_length()
    odd = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, int)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return (HEADER.pack(low, len(ids), width, len(odd)) + odd.astype("<u2").tobytes()
            + rest[odd].tobytes() + np.packbits(bits, bitorder="little").tobytes())


def unpack_block(payload: bytes, at: int) -> np.ndarray:
    low, size, width, exceptions = HEADER.unpack_from(payload, at)
    at += HEADER.size
    odd = np.frombuffer(payload, "<u2", exceptions, at)
    values = np.frombuffer(payload, "<u4", exceptions, at + 2 * exceptions)
    packed = np.frombuffer(payload, np.uint8, (size * width + 7) // 8, at + 6 * exceptions)
    bits = np.zeros((size, 32), np.uint8)
    bits[:, :width] = np.unpackbits(packed, count=size * width, bitorder="little").reshape(size, width)
    ids = np.packbits(bits, axis=1, bitorder="little").view("<u4")[:, 0].copy()
    ids[odd] = values
    return ids + np.uint32(low)


def pack_ids(ids: np.ndarray) -> bytes:
    """Number of blocks, the byte offset of each, then the blocks."""
    blocks = [pack_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    first = 4 + 4 * len(blocks)
    starts = [first, *accumulate(map(len, blocks), initial=first)][1:len(blocks) + 1]
    return struct.pack(f"<I{len(blocks)}I", len(blocks), *starts) + b"".join(blocks)


def unpack_ids(payload: bytes) -> np.ndarray:
    count, = struct.unpack_from("<I", payload)
    starts = struct.unpack_from(f"<{count}I", payload, 4)
    return np.concatenate([unpack_block(payload, s) for s in starts] or [np.empty(0, "<u4")])


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int = 2) -> DataFrame:
    """Encode every text, null as empty, and write the payloads in doc_id order.

    Rows are range-partitioned, by a text hash where ids are equal, and each
    partition becomes one shard with its documents' starts inside the shard.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard, start = TokenIds(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = encoder.encode(text, end_id)
                rows.append((shard, doc_id, start, len(ids), pack_ids(ids)))
                start += len(ids)
            frame = pd.DataFrame(rows, columns=["shard", "doc_id", "shard_start", "n_tokens", "payload"])
            yield frame.astype({"doc_id": "Int64"})

    ordered = (documents.select("doc_id", "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie"))
    return write_parquet(ordered.mapInPandas(
        encode, "shard int, doc_id long, shard_start long, n_tokens long, payload binary"), path)


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) from the written payloads.

    Shard totals, one number per partition written, give each shard's start.
    """
    spark = files.sparkSession
    totals = sorted(files.groupBy("shard").agg(F.sum("n_tokens")).collect())
    starts = accumulate((t[1] for t in totals), initial=0)
    shards = spark.createDataFrame([(t[0], s) for t, s in zip(totals, starts)], "shard int, before long")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [unpack_ids(p) for p in batch.payload]
            yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"), "start": batch.start,
                                "n_tokens": [len(i) for i in ids],
                                "ids_crc32": [zlib.crc32(i.tobytes()) for i in ids]})

    return (files.join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "payload")
            .mapInPandas(check, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids and read them back."""
    return read_token_files(write_token_files(read_table(spark, folder, "documents"),
                                              job_dir(spark, "token-ids"), default_vocabulary()))
