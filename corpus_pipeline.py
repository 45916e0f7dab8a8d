"""Turn a documents table into packed training sequences.

Each stage takes (spark, docs, folder) and returns the rows it keeps, with
their original columns; the last returns the packed pieces.  A stage's result
is written to the shared folder and read back as the next one's input, so a
lost executor never repeats more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from apsis.llm.bin_packing import pack_documents
from apsis.llm.cuckoo_dedup import find_digest_copies, normalised_digest
from apsis.llm.jaccard_join import near_duplicate_rows
from apsis.llm.language_id import UNDETERMINED, identify_language, train_language_model
from apsis.llm.row_keys import with_source
from apsis.llm.rule_cascade import apply_quality_rules
from apsis.llm.token_ids import default_vocabulary
from apsis.session import job_dir
from apsis.sinks.files import write_parquet
from apsis.sources.tables import read_table

SOURCE = "_source_of_row"  # where a row lies in the files of its table
FEW = 500_000  # rows whose sources may pass through the driver


def _keep(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """Rows that ``judge`` lets pass; column names cannot clash with those it adds."""
    plain = [c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)]
    return judge(docs.toDF(*plain)).where(condition).select(*plain).toDF(*docs.columns)


def pass_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _keep(docs, apply_quality_rules, "kept")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or no language above a half."""
    model = train_language_model(docs.select("doc_id", "text", "lang"))
    if model is None:
        return docs
    return _keep(docs, lambda rows: identify_language(rows, model),
                 f"lang_pred != '{UNDETERMINED}' AND lang_score >= 0.5")


def _without(docs: DataFrame, gone: DataFrame, name: str) -> DataFrame:
    """Rows of ``docs`` whose source is not in ``gone``, which is written first.

    While few rows go, Spark can then send their sources to the texts, not the texts to them.
    Their number decides, since a small file can hold millions of sources.
    """
    gone = write_parquet(gone.select(F.col("source").alias(SOURCE)), job_dir(docs.sparkSession, name))
    if gone.count() > FEW:
        gone = gone.hint("merge")
    left = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != SOURCE]).alias("document"), SOURCE)
    return left.join(gone, SOURCE, "left_anti").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the row with the largest doc_id of each text, once if it is repeated.

    Null and empty texts are equal.  A group without any id keeps one row.
    """
    rows = with_source(docs, SOURCE)
    digests = write_parquet(rows.select(F.col(SOURCE).alias("source"), "doc_id", normalised_digest("text").alias("digest")),
                            job_dir(spark, "digests"))
    kept = find_digest_copies(digests).where("kept").groupBy("digest").agg(F.min("source").alias("source"))
    return _without(rows, digests.join(kept, ["digest", "source"], "left_anti"), "exact-copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest doc_id.

    Rows are told apart by their place in the files, since ids may be repeated or
    missing.  Null and wordless texts have no near copies.
    """
    rows = with_source(docs, SOURCE)
    gone = near_duplicate_rows(rows.select("doc_id", "text", F.col(SOURCE).alias("source"))).where(
        "source != first.source")
    return _without(rows, gone, "near-copies")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2,048 tokens."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", pass_quality_rules),
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table under ``folder``."""
    docs, out = read_table(spark, folder, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_parquet(stage(spark, docs, folder), f"{out}/{number}")
    return docs
