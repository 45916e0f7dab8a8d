"""Streaming byte-level BPE: a bounded-lookahead encoder and an incremental decoder.

A sequence of tokens is the merge list's encoding exactly if each neighbouring
pair is the encoding of its own bytes.  So the encoding of every prefix of a
word is its last token plus the encoding of the shorter prefix, and the
prefixes that can still grow reach back at most one longest token.  A token is
stable, and emitted, once all of them agree on it.  Words within that
lookahead are merged directly and remembered.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from apsis.llm.token_ids import (END_OF_TEXT, END_OF_TEXT_ID, PATTERN, default_vocabulary,
                                 read_vocabulary)
from apsis.sources.tables import read_table

SPLIT = regex.compile(regex.escape(END_OF_TEXT) + "|" + PATTERN)
CHUNK = 8192


class StreamingBpe:
    def __init__(self, path: str, remembered: int = 200_000):
        self.ids = read_vocabulary(path)
        self.bytes_of = {i: token for token, i in self.ids.items()} | {
            END_OF_TEXT_ID: END_OF_TEXT.encode()}
        self.lookahead = max(map(len, self.ids))
        self.short = lru_cache(remembered)(self._short)
        self.neighbours = lru_cache(remembered)(
            lambda a, b: self.merge(self.bytes_of[a] + self.bytes_of[b]) == (a, b))
        self.alone = lru_cache(remembered)(lambda i: self.merge(self.bytes_of[i]) == (i,))

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Join the neighbouring parts of lowest rank until no pair is in the vocabulary."""
        ids, parts = self.ids, [word[i:i + 1] for i in range(len(word))]
        if word in ids and len(parts) == 1:
            return (ids[word],)
        absent = len(ids) + 1_000_000
        ranks = [ids.get(a + b, absent) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < absent:
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = ids.get(parts[at - 1] + parts[at], absent)
            if at < len(ranks):
                ranks[at] = ids.get(parts[at] + parts[at + 1], absent)
        return tuple(ids[p] for p in parts)

    def _short(self, word: str) -> tuple[int, ...]:
        return (END_OF_TEXT_ID,) if word == END_OF_TEXT else self.merge(word.encode("utf-8", "replace"))

    def long_word(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Tokens of one word that arrives in chunks, each as soon as it is stable.

        ``last[k]`` is the last token of the encoding of the first ``base + k``
        bytes; only the bytes after the last stable token are held.
        """
        held, last = b"", [None]
        before = None
        for chunk in chunks:
            for value in chunk:
                held += bytes((value,))
                size = len(held)
                for length in range(min(self.lookahead, size), 0, -1):
                    token = self.ids.get(held[size - length:])
                    if token is None:
                        continue
                    left = last[size - length] if length < size else before
                    if self.alone(token) if left is None else self.neighbours(left, token):
                        last.append(token)
                        break
                if size > 4 * self.lookahead:
                    stable = self._stable(last)
                    for token in stable:
                        yield token
                        before = token
                    done = sum(len(self.bytes_of[t]) for t in stable)
                    held, last = held[done:], [None, *last[done + 1:]]
        yield from self._path(last, len(held))

    def _path(self, last: list, end: int) -> list[int]:
        tokens = []
        while end:
            tokens.append(last[end])
            end -= len(self.bytes_of[last[end]])
        return tokens[::-1]

    def _stable(self, last: list) -> list[int]:
        """The tokens that the encodings of all prefixes still in reach share."""
        size = len(last) - 1
        ends = set(range(size - self.lookahead + 1, size + 1))
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - len(self.bytes_of[last[end]]))
        return self._path(last, ends.pop())

    def decode(self, blocks: Iterable[list[int]]) -> Iterator[str]:
        """Text of a stream of id blocks; bytes of an unfinished character wait for the next block."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for block in blocks:
            yield state.decode(b"".join([self.bytes_of[i] for i in block]))
        yield state.decode(b"", final=True)

    def encode(self, text: str | None) -> Iterator[list[int]]:
        """Ids of a text in blocks of about CHUNK."""
        block: list[int] = []
        for found in SPLIT.finditer(text or ""):
            if found.end() - found.start() <= self.lookahead:
                block += self.short(found.group())
            else:
                for token in self.long_word(text[at:min(at + CHUNK, found.end())].encode("utf-8", "replace")
                                            for at in range(found.start(), found.end(), CHUNK)):
                    block.append(token)
                    if len(block) >= CHUNK:
                        yield block
                        block = []
            if len(block) >= CHUNK:
                yield block
                block = []
        if block:
            yield block


def encode_and_decode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every whole text.

    Ids are hashed as decimals joined by commas.  A null text is encoded as an
    empty one: no ids, and the digests of an empty string.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = StreamingBpe(vocabulary)

        def one(text: str | None) -> tuple[int, str, str]:
            size, ids, decoded = 0, hashlib.sha256(), hashlib.sha256()

            def counted() -> Iterator[list[int]]:
                nonlocal size
                for block in coder.encode(text):
                    ids.update((("," if size else "") + ",".join(map(str, block))).encode())
                    size += len(block)
                    yield block

            for part in coder.decode(counted()):
                decoded.update(part.encode())
            return size, ids.hexdigest(), decoded.hexdigest()

        for batch in batches:
            rows = pd.DataFrame([one(t) for t in batch.text],
                                columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            rows.insert(0, "doc_id", batch.doc_id.astype("Int64").to_numpy(object))
            yield rows.astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document."""
    return encode_and_decode(read_table(spark, folder, "documents"), default_vocabulary())
