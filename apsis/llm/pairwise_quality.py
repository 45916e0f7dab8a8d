"""Document quality from pairwise preferences (Bradley-Terry).

Every (good, bad) pair of labelled documents is a preference.  The score is
linear in a text's features, and its weights minimise the logistic loss on
the pair's feature difference, over a bounded sample.  The quantile of the
scores of all labelled documents, at the share of bad labels, separates the
classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from apsis.llm.samples import balanced_sample, in_fold
from apsis.session import job_dir
from apsis.sinks.files import write_parquet
from apsis.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
BYTE_GROUPS = [bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b" \t\r", b"\n", SYMBOLS,
               b"!?", b".,;:", b"()[]{}\"'`", b"=/\\_-+~^@", bytes(range(128, 256))]
FEATURES = len(BYTE_GROUPS) + 6


def text_features(text: str | None) -> np.ndarray:
    """Shares of byte groups, and word, line and repetition measures of a whole text."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) if raw else np.zeros(256)
    shares = [counts[list(group)].sum() / max(len(raw), 1) for group in BYTE_GROUPS]
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n = max(len(words), 1)
    triples = set(zip(words, words[1:], words[2:]))
    return np.array([*np.sqrt(shares), np.log1p(len(words)), len(raw) / n / 10,
                     len(set(words)) / n, len(set(lines)) / max(len(lines), 1),
                     len(triples) / max(len(words) - 2, 1), len(lines) / n], np.float64)


class PairwiseRanker:
    def __init__(self, good: np.ndarray, bad: np.ndarray,
                 pairs: int = 20000, steps: int = 400, penalty: float = 1e-3, seed: int = 5):
        """Learn from up to ``pairs`` random preferences of a good row over a bad one."""
        both = np.concatenate([good, bad])
        self.centre, self.scale = both.mean(0), both.std(0) + 1e-3
        rng = np.random.default_rng(seed)
        gap = (good[rng.integers(len(good), size=pairs)]
               - bad[rng.integers(len(bad), size=pairs)]) / self.scale
        self.weights = np.zeros(both.shape[1])
        for _ in range(steps):
            miss = 1 / (1 + np.exp(np.clip(gap @ self.weights, -50, 50)))
            self.weights += 0.5 * (gap.T @ miss / pairs - penalty * self.weights)

    def raw(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.scale @ self.weights


def train_quality_ranker(documents: DataFrame, labels: DataFrame,
                         per_label: int = 1500) -> PairwiseRanker | None:
    """Fit on (doc_id, text) and (doc_id, quality); None unless both labels occur.

    At most ``per_label`` documents per label are used; only their feature
    vectors reach the driver.
    """
    labels = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").alias("label"))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch.label, "features": [text_features(t) for t in batch.text]})

    rows = (balanced_sample(labels, documents, per_label).selectExpr("int(label) label", "text")
            .mapInPandas(features, "label int, features array<double>")
            .orderBy("label", "features").toPandas())
    good, bad = [np.array(rows.features[rows.label == v].tolist()) for v in (1, 0)]
    return PairwiseRanker(good, bad) if len(good) and len(bad) else None


def rank_documents(documents: DataFrame, ranker: PairwiseRanker) -> DataFrame:
    """(doc_id, rank) of every whole text, any real number; a null text ranks as an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(ranker)

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                features = np.array([text_features(t) for t in batch.text])
                yield pd.DataFrame({"doc_id": batch.doc_id, "rank": shared.value.raw(features)})

    columns = documents.select("doc_id", "text")
    return columns.mapInPandas(rank, columns.select("doc_id").schema.add("rank", "double"))


def rank_threshold(ranked: DataFrame, labels: DataFrame) -> float:
    """The rank below which the share of labelled documents is that of bad labels.

    It lies midway between two successive ranks.  Only these reach the driver.
    """
    known = ranked.join(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id")
    rows, bad = known.agg(F.count("*"), F.count_if(F.col("quality") == 0)).first()
    if not rows:
        return 0.0
    ends = [min(bad + k, rows) / rows for k in (0, 1)]
    return sum(known.agg(F.percentile_approx("rank", ends, 100_000)).first()[0]) / 2


def score_quality(documents: DataFrame, labels: DataFrame, ranker: PairwiseRanker | None) -> DataFrame:
    """(doc_id, score) for every whole text; a null text scores as an empty one.

    The score is between 0 and 1, from 0.5 on for texts above the threshold that
    ``labels`` give.  Without a ranker every score is 0.5.
    """
    if ranker is None:
        return documents.select("doc_id", F.lit(0.5).alias("score"))
    ranked = write_parquet(rank_documents(documents, ranker), job_dir(documents.sparkSession, "quality"))
    return ranked.select("doc_id", (1 / (1 + F.exp(rank_threshold(ranked, labels) - F.col("rank")))).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third is held out of training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 3, 1)
    labels = read_table(spark, folder, "labels").where(~held_out)
    return score_quality(documents, labels, train_quality_ranker(documents, labels)).select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
