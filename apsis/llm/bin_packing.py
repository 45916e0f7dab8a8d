"""Packing token sequences with a grouping genetic algorithm.

Documents are cut to the sequence length where longer, and the pieces are
dealt into blocks.  Each block is solved on several islands, whose best
solutions then migrate into one last population.  A crossover injects the
other parent's fullest bins whole, dissolves the bins that share a piece with
them, and puts the displaced pieces back by best fit.  Pieces of poorly filled
bins are packed once more in wider blocks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from apsis.llm.small_batches import small_batches, with_columns
from apsis.llm.token_ids import TokenIds, default_vocabulary
from apsis.session import job_dir
from apsis.sinks.files import write_parquet
from apsis.sources.tables import read_table

Bins = list[list[int]]


def best_fit(items: list[int], sizes: list[int], bins: Bins, capacity: int) -> Bins:
    """Put items, largest first, each into the bin that it leaves least room in."""
    rooms = sorted((capacity - sum(sizes[i] for i in b), k) for k, b in enumerate(bins))
    for item in sorted(items, key=sizes.__getitem__, reverse=True):
        at = bisect_left(rooms, (sizes[item], -1))
        if at < len(rooms):
            room, k = rooms.pop(at)
            bins[k].append(item)
        else:
            room, k = capacity, len(bins)
            bins.append([item])
        insort(rooms, (room - sizes[item], k))
    return bins


def fitness(bins: Bins, sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins first, then fuller ones."""
    return -len(bins), sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def crossover(base: Bins, donor: Bins, sizes: list[int], capacity: int, rng) -> Bins:
    ranked = sorted(donor, key=lambda b: capacity - sum(sizes[i] for i in b))
    injected = [list(b) for b in ranked[:max(1, int(len(ranked) * rng.uniform(0.1, 0.6)))]]
    taken = {i for b in injected for i in b}
    untouched = [list(b) for b in base if taken.isdisjoint(b)]
    placed = taken.union(*untouched)
    return best_fit([i for b in base for i in b if i not in placed], sizes, injected + untouched, capacity)


def evolve(sizes: list[int], capacity: int, seed: int, elites: list[Bins] | None = None,
           population: int = 4, generations: int = 8) -> Bins:
    """The best packing found; it stops early when no packing can use fewer bins."""
    rng = np.random.default_rng(seed)
    people = list(elites or [best_fit(list(range(len(sizes))), sizes, [], capacity)])
    while len(people) < population:
        loose = people[0]
        keep = [list(b) for b in loose if rng.random() < 0.7]
        held = set().union(*keep)
        people.append(best_fit([i for i in rng.permutation(len(sizes)).tolist() if i not in held],
                               sizes, keep, capacity))
    rank = lambda bins: fitness(bins, sizes, capacity)
    least = -(-sum(sizes) // capacity)
    for _ in range(generations):
        people.sort(key=rank, reverse=True)
        if len(people[0]) == least:
            break
        one, two = rng.permutation(len(people))[:2]
        people[-1] = crossover(people[one], people[two], sizes, capacity, rng)
    return max(people, key=rank)


def cut_documents(documents: DataFrame, vocabulary: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Encode every text, null as empty, and cut it; only the first piece is short."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds(vocabulary)
        for batch in small_batches(batches):
            rows, sources = [], []
            for source, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.encode(text, end_id)
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity)
                    sources.append(source)
                    rows.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            yield with_columns(batch.select(["doc_id"]).take(pa.array(sources)), ["doc_id"], pd.DataFrame(
                rows, columns=["piece", "start", "length", "ids_crc32"]).astype({"piece": "int32"}))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _pack_blocks(pieces: DataFrame, blocks: int, capacity: int, islands: int) -> DataFrame:
    """(item, length, bin, fill): islands evolve apart, then their elites meet once."""
    def alone(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("item", ignore_index=True)
        bins = evolve(rows.length.tolist(), capacity, seed=key[1])
        return rows.assign(bin=_numbers(bins, len(rows)))

    def together(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["island", "item"], ignore_index=True)
        own = rows[rows.island == 0][["item", "length"]]
        elites = [[own.index[group.bin.to_numpy() == k].tolist() for k in range(group.bin.max() + 1)]
                  for _, group in rows.groupby("island")]
        bins = evolve(own.length.tolist(), capacity, seed=islands, elites=elites)
        number = _numbers(bins, len(own))
        fill = np.bincount(number, own.length).astype(np.int64)[number]
        first = pd.Series(own.item.to_numpy()).groupby(number).transform("min").to_numpy()
        return own.assign(bin=first, fill=fill)

    dealt = pieces.select("item", "length", F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"))
    apart = dealt.groupBy("block", "island").applyInPandas(
        alone, "item long, length long, block long, island int, bin long")
    return apart.groupBy("block").applyInPandas(together, "item long, length long, bin long, fill long")


def _numbers(bins: Bins, size: int) -> np.ndarray:
    number = np.empty(size, np.int64)
    for k, members in enumerate(bins):
        number[members] = k
    return number


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = 2048,
                   block_pieces: int = 1500, islands: int = 2) -> DataFrame:
    """One row per piece with its sequence and its offset there.

    sequence_id is the smallest internal piece number in the sequence.  A null
    or empty text is one piece that holds only the end id.
    """
    spark = documents.sparkSession
    folder = job_dir(spark, "packing")
    pieces = write_parquet(cut_documents(documents, vocabulary, capacity)
                           .withColumn("item", F.monotonically_increasing_id()), f"{folder}/pieces")
    loose = pieces.where(F.col("length") < capacity)
    blocks = -(-loose.count() // block_pieces) or 1
    first = write_parquet(_pack_blocks(loose, blocks, capacity, islands), f"{folder}/first")
    full = F.col("fill") >= int(0.97 * capacity)
    rest = first.where(~full)
    again = write_parquet(_pack_blocks(rest, -(-rest.count() // block_pieces) or 1, capacity, islands),
                          f"{folder}/again")
    packed = first.where(full).unionByName(again).select("item", "length", "bin").unionByName(
        pieces.where(F.col("length") == capacity).select("item", "length", F.col("item").alias("bin")))
    # A sequence holds at most ``capacity`` pieces, so this window is bounded.
    offsets = packed.selectExpr("item", "bin AS sequence_id",
                                "sum(length) OVER (PARTITION BY bin ORDER BY item) - length AS offset")
    return pieces.join(offsets, "item").drop("item")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), default_vocabulary())
