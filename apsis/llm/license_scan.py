"""License scan: phrase places, and a containment join with notice templates.

A notice stands where a run of words, at most a template's length to each side
of its middle, holds the needed share of the template's words.  Line breaks do
not matter, so a wrapped notice counts and scattered words do not.

Texts are cut into blocks that overlap by the longest run.  Words are ordered
by the number of documents that have them, rarest first.  A block can hold the
needed share of a template only if it has one of the template's rarest words
(prefix filter), and enough template words from that one on (positional
filter).  Only in such blocks are the runs compared with the whole template.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from apsis.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Notices that license a text, by label.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "gpl-3.0": "licensed under the gnu general public license version 3",
    "mit": "released under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this "
                 "software and associated documentation files",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
}


def words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; none for a null text."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(plain, NOT_WORD), lambda w: w != "")


def phrase_starts(found: Column, phrase: str) -> Column:
    """Word positions, from 0, where the phrase's words stand in a row."""
    parts = phrase.split()

    def starts(at: Column) -> Column:
        hit = F.get(found, at) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            hit = hit & (F.get(found, at + k) == part)
        return hit

    places = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda at: F.coalesce(starts(at), F.lit(False)))
    return F.when(F.arrays_overlap(found, F.array(F.lit(parts[-1]))), places).otherwise(
        F.array().cast("array<int>"))


def template_runs(documents: DataFrame, templates: dict[str, str], percent: int) -> DataFrame:
    """(row_key, label, containment) of texts with a run that holds ``percent`` of a template's words."""
    sets = {label: sorted(set(text.split())) for label, text in templates.items()}
    spans = {label: 2 * len(text.split()) + 1 for label, text in templates.items()}
    widest = max(spans.values())
    step = 8 * widest
    vocabulary = F.array(*[F.lit(w) for w in sorted(set().union(*sets.values()))])
    texts = documents.select("row_key", words(F.col("text")).alias("words"))
    # One count per template word, so the driver's order has a fixed size.
    counts = {r.word: r.n for r in texts.select(F.explode(F.array_intersect("words", vocabulary)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = sorted(set().union(*sets.values()), key=lambda w: (counts.get(w, 0), w))
    ranked = F.array(*[F.lit(w) for w in order])
    prefixes = []
    for label, members in sets.items():
        tokens = sorted(members, key=order.index)
        need = math.ceil(percent * len(tokens) / 100)
        prefixes += [(label, tokens, need, spans[label], at, token)
                     for at, token in enumerate(tokens[:len(tokens) - need + 1])]
    prefix = documents.sparkSession.createDataFrame(
        prefixes, "label string, tokens array<string>, need int, span int, at int, token string")
    rare = F.array(*[F.lit(w) for w in sorted({p[-1] for p in prefixes})])
    blocks = (texts.where(F.arrays_overlap("words", rare))
              .select("row_key", F.explode(F.transform(
                  F.sequence(F.lit(0), F.size("words"), F.lit(step)),
                  lambda start: F.slice("words", start + 1, step + widest - 1))).alias("block"))
              .select("row_key", "block", F.array_intersect(ranked, "block").alias("held"))
              .select("row_key", "block", "held", F.explode(F.array_intersect("held", rare)).alias("token")))
    starts = F.filter(F.sequence(F.lit(1), F.size("block")),
                      lambda start: F.array_contains("tokens", F.get("block", start - 1)))
    common = F.array_max(F.transform(
        starts, lambda start: F.size(F.array_intersect("tokens", F.slice("block", start, F.col("span"))))))
    return (blocks.join(F.broadcast(prefix), "token")
            .where(F.size("held") - F.array_position("held", F.col("token")) + 1 >= F.col("need"))
            .where(F.size("tokens") - F.col("at") >= F.col("need"))
            .where(F.size(F.array_intersect("tokens", "held")) >= F.col("need"))
            .select("row_key", "label", "tokens", "need", common.alias("common"))
            .where("common >= need")
            .groupBy("row_key", "label").agg(F.max(F.col("common") / F.size("tokens")).alias("containment")))


def scan_licenses(documents: DataFrame, templates: dict[str, str] | None = None,
                  percent: int = 90) -> DataFrame:
    """Phrase places and license labels of every whole text.

    Texts without a hit have null places, empty labels and score 0; the score
    is the largest containment of a template, or 1 where a phrase stands.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    labelled = template_runs(keyed, templates or TEMPLATES, percent).groupBy("row_key").agg(
        F.collect_set("label").alias("template_labels"), F.max("containment").alias("containment"))
    starts = [F.col(f"starts_{k}") for k in range(len(PHRASES))]
    places = keyed.select("doc_id", "row_key", words(F.col("text")).alias("words")).select(
        "doc_id", "row_key", F.size("words").cast("long").alias("n_words"),
        *[phrase_starts(F.col("words"), p).alias(f"starts_{k}") for k, p in enumerate(PHRASES)])
    base = F.array_compact(F.array(*[F.when(F.size(s) > 0, F.lit(label))
                                     for s, label in zip(starts, PHRASES.values())]))
    found = places.select("doc_id", "row_key", "n_words", F.concat(*starts).alias("starts"), base.alias("base"))
    none = F.array().cast("array<string>")
    return found.join(labelled, "row_key", "left").select(
        "doc_id", "n_words", F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").cast("long").alias("first_word"),
        F.array_max("starts").cast("long").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("template_labels", none))), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
