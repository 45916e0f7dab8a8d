"""Alignment of two tokenizers over the same text.

Both cut a text's bytes into tokens, at different places.  Every token points
to the farthest-right token of the other cut that overlaps it; following the
pointers by doubling leads each token to the last one of its group, which ends
where both cuts end.  All documents of a chunk are aligned in one pass, since a
document's end is always such a place.

How many documents hold a pair of linked ids is counted over the whole corpus.
A chunk sends each of its distinct pairs once, not once per document, so the
most common pair has one row per chunk.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from apsis.llm.token_ids import TokenIds, read_vocabulary
from apsis.session import job_dir
from apsis.sinks.files import write_parquet
from apsis.sources.tables import read_table

PIECE_IDS = 1 << 15  # more than the ids of the piece vocabulary
CHUNK_BYTES = 2 << 20
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def follow_pointers(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of both cuts, numbered from 0 from left to right.

    ``ends_a`` and ``ends_b`` are the tokens' end offsets; both cuts end together.
    """
    size_a = len(ends_a)
    to_b = np.searchsorted(ends_b, ends_a) + size_a
    to_a = np.searchsorted(ends_a, ends_b)
    own = np.arange(size_a, size_a + len(ends_b))
    # A token of B that ends with one of A is the last of its group and points to itself.
    target = np.concatenate([to_b, np.where(ends_a[to_a] == ends_b, own, to_a)])
    while not np.array_equal(target, further := target[target]):
        target = further
    last = np.zeros(len(target), np.int64)
    last[target] = 1
    group = (np.cumsum(last) - 1)[target]
    return group[:size_a], group[size_a:]


def overlapping_pairs(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices (a, b) of all pairs of tokens whose byte ranges overlap."""
    first = np.searchsorted(ends_b, np.concatenate([[0], ends_a])[:-1], side="right")
    count = np.searchsorted(ends_b, ends_a) - first + 1
    a = np.repeat(np.arange(len(ends_a)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)


class TokenizerPair:
    """Encodes texts with a byte-level BPE vocabulary (A) and a piece model (B)."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        self.bytes_ids = TokenIds(byte_vocabulary)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        vocabulary = read_vocabulary(byte_vocabulary)
        self.token_a = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.token_a[number] = token
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.token_b = [bytes([int(m[1], 16)]) if (m := BYTE_PIECE.fullmatch(name))
                        else name.replace("▁", " ").encode() for name in names]
        self.length_a = np.array([len(t) for t in self.token_a])
        self.length_b = np.array([len(t) for t in self.token_b])
        # An id's text with what may follow it: another of its side, the other side, another group.
        self.texts = np.array([f"{i}{end}" for end in ",|;" for i in range(max(len(self.token_a), len(names)))],
                              object).reshape(3, -1)

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both sides; none for a null or empty text, or one that a side does not keep byte for byte."""
        if not text:
            return [], []
        whole = " " + text
        a, b = self.bytes_ids.encode_plain(whole), self.pieces.encode(text)
        data = whole.encode()
        if (b"".join(map(self.token_a.__getitem__, a)) != data
                or b"".join(map(self.token_b.__getitem__, b)) != data):
            return [], []
        return a, b

    def written_groups(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> list[str]:
        """Each token's id with its separator, in the order of the groups, A before B."""
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        side = np.concatenate([2 * group_a, 2 * group_b + 1])[order]
        closes = np.append(side[1:] != side[:-1], True)[:len(side)]
        return self.texts[np.where(closes, 1 + side % 2, 0), np.concatenate([a, b])[order]].tolist()


def _aligned_chunk(pair: TokenizerPair, chunk: int, doc_ids: list, texts: list) -> pd.DataFrame:
    """One row per document, and one (with ``pairs``) that lists the chunk's distinct linked pairs."""
    ids = [[np.array(side, np.int64) for side in pair.encode(text)] for text in texts]
    n_a, n_b = (np.array([len(one[side]) for one in ids]) for side in (0, 1))
    a, b = (np.concatenate([one[side] for one in ids]) for side in (0, 1))
    ends_a, ends_b = np.cumsum(pair.length_a[a]), np.cumsum(pair.length_b[b])
    group_a, group_b = follow_pointers(ends_a, ends_b)
    at_a, at_b = overlapping_pairs(ends_a, ends_b)
    document = np.repeat(np.arange(len(ids)), n_a)[at_a]
    codes, place = np.unique(a[at_a] * PIECE_IDS + b[at_b], return_inverse=True)
    size, n_links = max(len(codes), 1), np.bincount(document, minlength=len(ids))
    links = np.sort(document * size + place)
    place = links % size
    holders = np.bincount(place[np.append(True, links[1:] != links[:-1])[:len(links)]], minlength=len(codes))
    from_link = np.concatenate([[0], np.cumsum(n_links)])
    # A document's places are stored as steps from one to the next, which are small.
    steps, first = np.diff(place, prepend=0), from_link[:-1][n_links > 0]
    steps[first] = place[first]
    steps = steps.astype("<u2" if steps.max(initial=0) < 1 << 16 else "<u4")
    written = pair.written_groups(a, b, group_a, group_b)
    from_token = np.concatenate([[0], np.cumsum(n_a + n_b)])
    from_a = np.cumsum(n_a) - n_a
    rows = []
    for i, doc_id in enumerate(doc_ids):
        text = "".join(written[from_token[i]:from_token[i + 1]])[:-1]
        groups = group_a[from_a[i] + n_a[i] - 1] - group_a[from_a[i]] + 1 if text else 0
        rows.append((chunk, doc_id, n_a[i], n_b[i], groups, hashlib.sha256(text.encode()).hexdigest() if text else "",
                     n_links[i], steps[from_link[i]:from_link[i + 1]].tobytes(), None, None))
    rows.append((chunk, None, 0, 0, 0, None, 0, None, codes, holders))
    return pd.DataFrame(rows, columns=["chunk", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links",
                                       "links", "pairs", "holders"]).astype({"doc_id": "Int64"})


def align_documents(documents: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """(chunk, doc_id, counts, groups_sha256, links) per document, with one row of pairs per chunk.

    A chunk holds documents of about CHUNK_BYTES together, or one longer document.
    """
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = TokenizerPair(byte_vocabulary, piece_model)
        chunk, doc_ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.doc_id, batch.text):
                doc_ids.append(doc_id)
                texts.append(text)
                size += len(text or "")
                if size >= CHUNK_BYTES:
                    yield _aligned_chunk(pair, chunk, doc_ids, texts)
                    chunk, doc_ids, texts, size = chunk + 1, [], [], 0
        if doc_ids:
            yield _aligned_chunk(pair, chunk, doc_ids, texts)

    return documents.select("doc_id", "text").mapInPandas(
        align, "chunk long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, "
               "links binary, pairs array<long>, holders array<long>")


def _scored(key: tuple, documents: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """Look up every link of a chunk's documents in the chunk's pairs."""
    pairs = pairs.sort_values("place")
    count, best = pairs["count"].to_numpy(np.int64), pairs.best.to_numpy(np.int64)
    links = [np.cumsum(np.frombuffer(value, f"<u{len(value) // n}"), dtype=np.int64) if n else np.empty(0, np.int64)
             for value, n in zip(documents.links, documents.n_links)]
    return documents.drop(columns=["chunk", "links"]).assign(
        n_best=[best[found].sum() for found in links],
        count_sum=[count[found].sum() for found in links])


def score_alignments(documents: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """How each document's tokens align, and how common its links are in the whole corpus.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (overlapping pairs of
    tokens), n_best (links to the B id that most documents link with the A id,
    ties included), count_sum (documents that hold the link's pair, over all
    links) and groups_sha256.  A null or empty text, or one that either side
    changes, has no tokens: zeros and an empty text.  Repeated ids stay apart.
    """
    folder = job_dir(documents.sparkSession, "alignment")
    aligned = write_parquet(align_documents(documents, byte_vocabulary, piece_model), f"{folder}/aligned")
    sent = aligned.where("pairs IS NOT NULL").select(
        "chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "pair"))
    sent = sent.select("chunk", "place", F.col("pair.pairs").alias("pair"), "pair.holders")
    counts = write_parquet(sent.groupBy("pair").agg(F.sum("holders").alias("count")), f"{folder}/counts")
    a = F.expr(f"pair div {PIECE_IDS}").alias("a")
    highest = counts.groupBy(a).agg(F.max("count").alias("highest"))
    ranked = counts.select("*", a).join(highest, "a").select(
        "pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    found = sent.select("chunk", "place", "pair").join(ranked, "pair").select(
        F.col("chunk").alias("of_chunk"), "place", "count", "best")
    rows = aligned.where("pairs IS NULL").drop("pairs", "holders")
    return rows.groupBy("chunk").cogroup(found.groupBy("of_chunk")).applyInPandas(
        _scored, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, "
                 "n_best long, count_sum long")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of every document under the byte-level and the piece vocabulary."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    return score_alignments(read_table(spark, folder, "documents"), f"{vocabularies}/byte_bpe_50k.json",
                            f"{vocabularies}/piece_bpe_32k.model")
