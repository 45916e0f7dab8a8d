"""Language identification with a byte convolutional network.

Filters of several widths slide over a text's UTF-8 bytes, each keeps its
largest response in a window (max pooling), and a softmax over the pooled
responses gives the language.  The network is trained in numpy on a bounded,
balanced sample of labelled documents and applied to every window of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from apsis.llm.samples import balanced_sample, in_fold
from apsis.llm.small_batches import small_batches, with_columns
from apsis.sources.tables import read_table

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 256
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


def byte_windows(text: str) -> np.ndarray:
    """The text's bytes, A-Z lower-cased, as zero-padded rows of WINDOW bytes."""
    raw = text.encode("utf-8", "replace").lower()
    rows = max(1, -(-len(raw) // WINDOW))
    return np.frombuffer(raw.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


class ByteConvNet:
    """Weights are ``filters[k][j, byte]``: the response of width k's filters to a byte at offset j."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.dense + self.bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64,
            rate: float = 0.01, seed: int = 11) -> ByteConvNet:
        """Minimise cross-entropy with Adam; pooling passes gradients to the winning position."""
        rng = np.random.default_rng(seed)
        weights = [*self.filters, self.dense, self.bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for lo in range(0, len(order), batch):
                rows = order[lo:lo + batch]
                x, n = windows[rows], len(rows)
                pooled, winners = [], []
                for table, width in zip(self.filters, WIDTHS):
                    span = WINDOW - width + 1
                    response = sum(table[j][x[:, j:j + span]] for j in range(width))
                    best = response.argmax(1)
                    winners.append(best)
                    pooled.append(np.take_along_axis(response, best[:, None], 1)[:, 0])
                hidden = np.concatenate(pooled, 1)
                error = self._softmax(hidden)
                error[np.arange(n), labels[rows]] -= 1
                error /= n
                back = error @ self.dense.T
                grads = []
                for k, (table, width) in enumerate(zip(self.filters, WIDTHS)):
                    grad = np.zeros_like(table)
                    part = back[:, k * FILTERS:(k + 1) * FILTERS]
                    for j in range(width):
                        seen = np.take_along_axis(x, winners[k] + j, 1)
                        np.add.at(grad[j], (seen, np.arange(FILTERS)[None]), part)
                    grads.append(grad)
                grads += [hidden.T @ error, error.sum(0)]
                step += 1
                for w, g, m, v in zip(weights, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self

    def prepare(self) -> ByteConvNet:
        """Sum filter weights over byte pairs, so that scoring looks up pairs, not bytes."""
        two, three, four = self.filters
        pair = lambda a, b: (a[:, None] + b[None]).reshape(65536, FILTERS)
        self.pairs = pair(*two), pair(three[0], three[1]), pair(four[0], four[1]), pair(four[2], four[3])
        return self

    def probabilities(self, windows: np.ndarray, block: int = 64) -> np.ndarray:
        out = []
        two, three, low, high = self.pairs
        for lo in range(0, len(windows), block):
            x = windows[lo:lo + block].astype(np.int32)
            at = x[:, :-1] * 256 + x[:, 1:]
            third = np.take(three, at[:, :-1], 0)
            third += np.take(self.filters[1][2], x[:, 2:], 0)
            fourth = np.take(low, at[:, :-2], 0)
            fourth += np.take(high, at[:, 2:], 0)
            out.append(self._softmax(np.concatenate(
                [np.take(two, at, 0).max(1), third.max(1), fourth.max(1)], 1)))
        return np.concatenate(out)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the largest mean probability over all windows of the text."""
        if not text or not LETTER.search(text):
            return UNDETERMINED, 0.0
        windows = byte_windows(text)
        total = np.zeros(len(self.languages))
        for lo in range(0, len(windows), 4096):
            total += self.probabilities(windows[lo:lo + 4096]).sum(0)
        best = int(total.argmax())
        return self.languages[best], float(min(1.0, total[best] / len(windows)))


def train_language_model(labelled: DataFrame, per_language: int = 300,
                         windows_per_language: int = 2000) -> ByteConvNet | None:
    """Fit on (doc_id, text, lang) rows; None if no row has both a text and a language.

    A training row is one window of bytes with its document's language.  The
    whole texts of at most ``per_language`` documents per language are cut into
    windows, and at most ``windows_per_language`` of these are used, so the model
    is fitted in constant memory and every part of a text is as likely to be used.
    """
    sample = balanced_sample(labelled.select("doc_id", F.col("lang").alias("label")), labelled,
                             per_language)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, text in zip(batch.label, batch.text):
                if LETTER.search(text):
                    windows = byte_windows(text)
                    for lo in range(0, len(windows), 4096):
                        yield pd.DataFrame({"label": label, "window": [w.tobytes() for w in windows[lo:lo + 4096]]})

    key = F.xxhash64("window")
    rows = (sample.mapInPandas(cut, "label string, window binary")
            .groupBy("label", F.pmod(key, F.lit(windows_per_language)).alias("bucket"))
            .agg(F.min_by("window", key).alias("window")).orderBy("label", "bucket").toPandas())
    if rows.empty:
        return None
    languages = sorted(rows.label.unique())
    windows = np.frombuffer(b"".join(rows.window), np.uint8).reshape(-1, WINDOW)
    return ByteConvNet(languages).fit(windows, rows.label.map(languages.index).to_numpy())


def identify_language(documents: DataFrame, model: ByteConvNet | None) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score`` (0 to 1) for every whole text.

    A null text or one without a letter is ``und`` with score 0, as is every
    text if there is no model.  Other columns pass through unchanged, but an
    input column named like one of the two is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    kept = [c for c in documents.columns if c not in ("lang_pred", "lang_score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value.prepare() if shared.value else None
        for batch in small_batches(batches):
            found = [net.predict(t) if net else (UNDETERMINED, 0.0) for t in batch.column("text").to_pylist()]
            yield with_columns(batch, kept, pd.DataFrame(found, columns=["lang_pred", "lang_score"]))

    passed = documents.select(*[f"`{c}`" for c in kept])
    schema = StructType([*passed.schema.fields, StructField("lang_pred", StringType()),
                         StructField("lang_score", DoubleType())])
    return passed.mapInArrow(score, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of training."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = train_language_model(documents.where(~held_out).select("doc_id", "text", "lang"))
    return identify_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
