"""Quality rules applied as a short-circuit cascade.

Each rule's cost and the share of texts it rejects are measured on a small
sample.  Rules then run in order of rejections per unit of cost, and a text
leaves the cascade at the first rule it breaks.  The order changes the work,
never the verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from apsis.llm.small_batches import small_batches, with_columns
from apsis.sources.tables import read_table

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))


def count_of(raw: bytes, members: bytes) -> int:
    return len(raw) - len(raw.translate(None, members))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, covered, end = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if found[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def measures(text: str | None) -> dict[str, int]:
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return {"n_words": len(words), "word_chars": len(text or "") - count_of(raw, SPACES),
            "n_symbols": count_of(raw, SYMBOLS), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeated_words(words)}


def many_symbols(raw: bytes) -> bool:
    return 10 * count_of(raw, SYMBOLS) > 3 * len(raw.split())


def mostly_upper_case(raw: bytes) -> bool:
    return 2 * count_of(raw, UPPER) > count_of(raw, LETTERS) > 0


def mostly_repeated_lines(raw: bytes) -> bool:
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return 2 * (len(lines) - len(set(lines))) > len(lines)


def few_letters(raw: bytes) -> bool:
    return 2 * count_of(raw, LETTERS) < len(raw) - count_of(raw, SPACES)


def many_exclamations(raw: bytes) -> bool:
    return 10 * raw.count(b"!!") > 3 * len(raw.split())


Rule = Callable[[bytes], bool]
RULES: list[Rule] = [many_symbols, mostly_upper_case, mostly_repeated_lines, few_letters,
                     many_exclamations]


def order_rules(texts: list[str], rules: list[Rule]) -> list[Rule]:
    """Rules by rejected texts per second on ``texts``, best first."""
    raws = [(t or "").encode("utf-8", "replace") for t in texts]

    def worth(rule: Rule) -> float:
        start = time.perf_counter()
        rejected = sum(rule(raw) for raw in raws)
        return rejected / (time.perf_counter() - start + 1e-9)

    return sorted(rules, key=worth, reverse=True)


def apply_quality_rules(documents: DataFrame, rules: list[Rule] | None = None,
                        sample_rows: int = 200, sample_chars: int = 20000) -> DataFrame:
    """``documents`` with the text measures, ``base_failed`` and ``kept``.

    A text fails the base rule with under 50 words, or with more than half of
    its words in repeated three-word windows; a null text has no words.  Others
    pass through the cascade and are kept if they break no rule.  Only rule
    order is learned from the sample (``sample_rows`` rows, cut to
    ``sample_chars``); every verdict reads the whole text.
    """
    sample = [r.text for r in documents.select(F.substring("text", 1, sample_chars).alias("text"))
              .limit(sample_rows).collect()]
    ordered = order_rules(sample, rules or RULES)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    passed = documents.select(*[f"`{c}`" for c in documents.columns
                                if c not in {*names, "base_failed", "kept"}])
    columns = passed.columns

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column("text").to_pylist()
            rows = pd.DataFrame([measures(t) for t in texts], columns=names)
            failed = (rows.n_words < 50) | (100 * rows.n_repeat_words > 50 * rows.n_words)
            kept = [not bad and not any(rule(t.encode("utf-8", "replace")) for rule in ordered)
                    for t, bad in zip(texts, failed)]
            yield with_columns(batch, columns, rows.assign(base_failed=failed, kept=kept))

    schema = StructType([*passed.schema.fields, *[StructField(n, LongType()) for n in names],
                         StructField("base_failed", BooleanType()), StructField("kept", BooleanType())])
    return passed.mapInArrow(judge, schema)


def document_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return apply_quality_rules(
        read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
