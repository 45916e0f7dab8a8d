"""Merkle manifest of a dataset: one digest vouches for every row.

The rows of each tree are its leaves, in a fixed order.  At each level a node
finds the others of its run with equijoins on their computed indices (its own
index XOR 1 in runs of two, shifted slots otherwise), and the node in slot zero
emits the run's parent.  The roots of all trees are the leaves of one last
tree.  The digests that a node met before and after it are one *step*; a leaf's
steps up to the root prove it without any other row.

Digests are SHA-256 over lower-case hexadecimal text, kept as 32 bytes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from apsis.operators.numbering import number_rows
from apsis.session import job_dir
from apsis.sinks.files import write_parquet

DOCUMENT_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
STEPS = "array<struct<before: binary, after: binary>>"


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def hex_text(value: Column) -> Column:
    return F.lower(F.hex(value))


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return digest(F.concat(*[
        F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
        for text in texts]))


def fold(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to along ``steps``."""
    return F.aggregate(steps, leaf, lambda node, step: digest(
        hex_text(F.concat(step["before"], node, step["after"]))))


def met_digests(steps: Column) -> Column:
    """All digests that the steps hold, level by level and from left to right, in one value."""
    return F.aggregate(steps, F.lit(b""), lambda met, step: F.concat(met, step["before"], step["after"]))


def _with_steps(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Add each node's ``before`` and ``after``: the digests of its run to its left and right."""
    slot = F.col("place") % fan_out
    found = nodes
    for shift in range(1, fan_out):
        other = (F.col("place").bitwiseXOR(F.lit(1)) if fan_out == 2
                 else F.col("place") - slot + (slot + shift) % fan_out)
        siblings = nodes.where("size > 1").select(
            "tree", F.col("place").alias(f"place_{shift}"), F.col("digest").alias(f"digest_{shift}"))
        found = found.withColumn(f"place_{shift}", other).join(siblings, ["tree", f"place_{shift}"], "left")

    def joined(side: Column) -> Column:
        members = F.array_sort(F.array(*[F.struct(F.col(f"place_{i}").alias("at"), F.col(f"digest_{i}").alias("digest"))
                                         for i in range(1, fan_out)]))
        return F.aggregate(F.filter(members, lambda m: m["digest"].isNotNull() & side(m["at"])),
                           F.lit(b""), lambda met, m: F.concat(met, m["digest"]))

    return found.withColumns({"before": joined(lambda p: p < F.col("place")),
                              "after": joined(lambda p: p > F.col("place"))}).drop(
        *[f"{name}_{i}" for name in ("place", "digest") for i in range(1, fan_out)])


def _levels(leaves: DataFrame, fan_out: int, folder: str) -> list[DataFrame]:
    """The nodes of each level with their steps; a tree's root is its only node of ``size`` 1."""
    levels, nodes = [], leaves
    size = leaves.agg(F.max("size")).first()[0] or 0
    while size:
        levels.append(write_parquet(_with_steps(nodes, fan_out), f"{folder}/level={len(levels)}"))
        size = 0 if size == 1 else -(-size // fan_out)
        nodes = levels[-1].where((F.col("size") > 1) & (F.col("place") % fan_out == 0)).select(
            "tree", F.expr(f"place div {fan_out}").alias("place"),
            F.expr(f"(size + {fan_out - 1}) div {fan_out}").alias("size"),
            digest(hex_text(F.concat("before", "digest", "after"))).alias("digest"))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [level.where("size = 1").select("tree", "digest") for level in levels])


def _proofs(levels: list[DataFrame], tops: DataFrame, fan_out: int) -> DataFrame:
    """Leaves with the steps to the top, found from the top down.

    ``tops`` has each tree's (tree, above, steps): what its leaves inherit.
    """
    tops = tops.select("tree", F.lit(-1).cast("long").alias("up"), "above", "steps")
    known, own = tops, F.array(F.struct("before", "after"))
    for number, level in reversed(list(enumerate(levels))):
        up = F.when(F.col("size") == 1, F.lit(-1)).otherwise(F.expr(f"place div {fan_out}"))
        found = level.withColumn("up", up).join(known, ["tree", "up"]).withColumn(
            "steps", F.when(F.col("size") == 1, F.col("steps")).otherwise(F.concat(own, "steps")))
        if number == 0:
            return found
        known = found.select("tree", F.col("place").alias("up"), "above", "steps").unionByName(tops)


def prove_rows(rows: DataFrame, leaf: str, tree: str, order: list[str], fan_out: int = 2) -> DataFrame:
    """Build the manifest over ``rows`` and return every row with its proof.

    ``leaf`` names the column with each row's digest.  Returns row (all input
    columns as a struct, so that no name can clash), leaf, subroot (of the row's
    tree), root and steps.  Trees are ordered by the UTF-8 bytes of ``tree``, the
    null one first.  Rows are ordered by ``order``, nulls first, and then by
    digest, so equal rows may swap places without effect.  A tree of one row has
    that leaf as its root; an empty table has no proofs.
    """
    folder = job_dir(rows.sparkSession, "manifest")
    # A prefix keeps the null tree apart from one with an empty name, and first.
    named = write_parquet(rows.select(
        F.struct("*").alias("row"), F.col(leaf).alias("digest"), F.struct(*order, leaf).alias("sort_key"),
        F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree")), f"{folder}/leaves")
    inner = _levels(number_rows(named, "tree", "sort_key", f"{folder}/rows").drop("sort_key"), fan_out,
                    f"{folder}/rows")
    if not inner:
        own = F.col("digest")
        return named.select("row", own.alias("leaf"), own.alias("subroot"), own.alias("root"),
                            F.array().cast(STEPS).alias("steps"))
    subroots = _roots(inner).select(F.lit("").alias("tree"), F.col("tree").alias("sort_key"),
                                    F.col("tree").alias("name"), "digest")
    outer = _levels(number_rows(subroots, "tree", "sort_key", f"{folder}/trees").drop("sort_key"), fan_out,
                    f"{folder}/trees")
    top = _roots(outer).select("tree", F.col("digest").alias("above"), F.array().cast(STEPS).alias("steps"))
    tops = write_parquet(_proofs(outer, top, fan_out).select(
        F.col("name").alias("tree"), F.struct(F.col("digest").alias("subroot"), F.col("above").alias("root"))
        .alias("above"), "steps"), f"{folder}/tops")
    return _proofs(inner, tops, fan_out).select("row", F.col("digest").alias("leaf"), "above.*", "steps")


def check_leaves(proofs: DataFrame, leaf: Column) -> DataFrame:
    """Add ``folded_root``, where ``leaf`` leads now, and ``verified``: whether that is the root."""
    return proofs.withColumn("folded_root", fold(leaf, F.col("steps"))).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def document_leaves(documents: DataFrame, fan_out: int = 2) -> DataFrame:
    """Manifest of a documents table: one tree per language, ordered by doc_id."""
    rows = documents.select("doc_id", "lang", row_digest(*[F.col(c) for c in DOCUMENT_COLUMNS]).alias("leaf"))
    return prove_rows(rows, "leaf", "lang", ["doc_id"], fan_out)
