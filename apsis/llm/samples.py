"""Bounded, reproducible samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def in_fold(doc_id: str, parts: int, part: int) -> Column:
    """True for rows whose crc32 of the id text leaves ``part``; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part,
                      F.lit(False))


def balanced_sample(labels: DataFrame, documents: DataFrame, per_label: int) -> DataFrame:
    """At most ``per_label`` documents of each label, as (label, text).

    ``labels`` has (doc_id, label).  Ids are hashed into ``per_label`` buckets and
    the smallest hash of each bucket is taken, so the choice combines map-side
    and reads no text; only the chosen documents' texts are then fetched.
    """
    key = F.xxhash64("doc_id")
    chosen = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
              .select("label", key.alias("key"))
              .groupBy("label", F.pmod("key", F.lit(per_label)).alias("bucket"))
              .agg(F.min("key").alias("key")).select("label", "key"))
    return (documents.where("text IS NOT NULL").select(key.alias("key"), "text")
            .join(F.broadcast(chosen), "key").dropDuplicates(["key", "label"])
            .select("label", "text"))
