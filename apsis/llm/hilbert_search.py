"""Nearest neighbours from several shifted Hilbert orderings.

Vectors are projected to a few dimensions, turned and shifted differently for
each curve, and ranked by their place on it.  A query is compared with the
vectors at most ``window`` ranks away on any curve; what the curves find is
merged and ranked by the distance of the original vectors.  The window is the
smallest that keeps the wanted recall, measured against brute force on a bounded
sample of queries, so vectors without structure are compared widely and
clustered ones narrowly.

Equal vectors are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from apsis.operators.numbering import number_rows
from apsis.session import job_dir
from apsis.sinks.files import write_parquet
from apsis.sources.tables import read_table

PROJECTED, BITS = 8, 7  # dimensions of a curve and bits of each: a key of 56 bits
AXES = 12  # main axes that the projections are drawn from
FITTED, TRIED = 2000, 300  # vectors that place the axes, queries that set the window
LEAST_BLOCK, LARGEST_BLOCK = 1 << 13, 1 << 18
QUERIES_AT_ONCE = 1 << 14


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (a row of unsigned coordinates) on the Hilbert curve.

    John Skilling's method ("Programming the Hilbert curve", 2004), for all cells at once.
    """
    x = cells.T.astype(np.uint64)
    none = np.uint64(0)
    for bit in range(bits - 1, 0, -1):
        high, low = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for axis in x:
            turned = (axis & high) != 0
            swapped = np.where(turned, none, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swapped)
            axis ^= swapped
    for one, axis in zip(x, x[1:]):
        axis ^= one
    flips = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & np.uint64(1 << bit), np.uint64((1 << bit) - 1), none)
    key = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in x ^ flips:
            key = key << np.uint64(1) | axis >> np.uint64(bit) & np.uint64(1)
    return key.astype(np.int64)


def fit_curves(sample: np.ndarray, curves: int, seed: int = 0) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(directions, lowest, width) of each curve; cells cover twice the sample's range, to leave room for the shift."""
    rng = np.random.default_rng(seed)
    axes = np.linalg.svd(sample - sample.mean(0), full_matrices=False)[2][:AXES]
    fitted = []
    for _ in range(curves):
        turn = np.linalg.qr(rng.normal(size=(len(axes), len(axes))))[0]
        directions = axes.T @ turn[:, :PROJECTED]
        seen = sample @ directions
        width = np.maximum(np.ptp(seen, axis=0), 1e-12)
        fitted.append((directions, seen.min(0) - rng.random(len(width)) * width, 2 * width))
    return fitted


def nearest_in(queries: np.ndarray, vectors: np.ndarray, allowed: np.ndarray | None, k: int
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, distance) of the k nearest allowed vectors of each query, as indices.

    A fast product picks a few more than k; their distances are then taken exactly.
    """
    rough = (vectors ** 2).sum(1) - 2 * queries @ vectors.T
    if allowed is not None:
        rough[~allowed] = np.inf
    picked = min(2 * k + 8, len(vectors))
    found = np.argpartition(rough, picked - 1, axis=1)[:, :picked]
    exact = np.sqrt(((queries[:, None] - vectors[found]) ** 2).sum(2))
    exact[~np.isfinite(np.take_along_axis(rough, found, 1))] = np.inf
    best = np.argsort(exact, axis=1, kind="stable")[:, :k]
    exact = np.take_along_axis(exact, best, 1)
    query, column = np.nonzero(np.isfinite(exact))
    return query, found[query, best[query, column]], exact[query, column]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with a finite vector that is not zero, of the commonest length, and a ``code`` for equal ones."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    rows = vectors.select("vec_id", "embedding").where(
        F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (length.n if length else 0)).withColumn(
        "code", F.concat(F.hex(F.xxhash64("embedding")), F.hex(F.hash("embedding"))))


def _distinct_vectors(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(code, embedding, ids, asked): each distinct vector with its k + 1 smallest ids."""
    order = Window.partitionBy("code").orderBy("vec_id")
    kept = rows.withColumn("copy", F.dense_rank().over(order)).where(F.col("copy") <= k + 1)
    return kept.groupBy("code").agg(F.any_value("embedding").alias("embedding"),
                                    F.array_sort(F.collect_set("vec_id")).alias("ids")) \
        .join(queries.select("code", F.lit(True).alias("asked")).distinct(), "code", "left")


def _ranks(points: DataFrame, curves: list, folder: str) -> DataFrame:
    """(code, ranks): each distinct vector's place on every curve."""
    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = _matrix(batch.embedding)
                for number, (directions, lowest, width) in enumerate(curves):
                    cells = np.clip((found @ directions - lowest) / width * (1 << BITS), 0, (1 << BITS) - 1)
                    yield pd.DataFrame({"curve": number, "code": batch.code, "key": hilbert_keys(cells, BITS)})

    keys = points.select("code", "embedding").mapInPandas(locate, "curve int, code string, key long")
    placed = number_rows(keys.select("curve", "code", F.struct("key", "code").alias("order")), "curve", "order", folder)
    return placed.groupBy("code").agg(F.array_sort(F.collect_list(F.struct("curve", "place"))).alias("ranks")) \
        .select("code", F.col("ranks.place").alias("ranks"))


def _measured_window(points: DataFrame, k: int, recall: float) -> int:
    """The rank distance within which the wanted share of true neighbours lies on some curve."""
    asked = points.where("asked").orderBy("code").limit(TRIED).select("code", "embedding", "ranks").toPandas()
    tried = _matrix(asked.embedding)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                query, vector, score = nearest_in(tried, _matrix(batch.embedding), None, k + 1)
                yield pd.DataFrame({"query": query, "score": score, "ranks": batch.ranks.to_numpy()[vector]})

    found = points.select("embedding", "ranks").mapInPandas(nearest, "query int, score double, ranks array<long>")
    best = found.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy("score", "ranks"))) \
        .where(F.col("n") <= k + 1).toPandas()
    gaps = np.abs(np.stack(best.ranks) - np.stack(asked.ranks)[best["query"]]).min(1)
    return int(np.quantile(gaps[best.n > 1], recall, method="higher")) if (best.n > 1).any() else 1


def _search_blocks(points: DataFrame, window: int, k: int) -> DataFrame:
    """(query, score, ids): the nearest vectors of each query in every block that its windows reach."""
    block = min(max(window // 4, LEAST_BLOCK), LARGEST_BLOCK)
    total, asked = points.select(F.count(F.lit(1)), F.count("asked")).first()
    shares = max(1, -(-asked * min(1, (2 * window + block) / total) // QUERIES_AT_ONCE))
    ranked = points.select("*", F.posexplode("ranks").alias("curve", "rank"))
    vectors = ranked.select("curve", "rank", "embedding", "ids", F.expr(f"rank div {block}").alias("block"),
                            F.explode(F.sequence(F.lit(0), F.lit(int(shares) - 1))).alias("share"))
    first, last = F.greatest(F.col("rank") - window, F.lit(0)), F.least(F.col("rank") + window, F.lit(total - 1))
    queries = ranked.where("asked").select(
        F.col("curve").alias("on_curve"), "rank", "embedding", F.col("code").alias("query"),
        F.pmod(F.xxhash64("code"), F.lit(int(shares))).cast("int").alias("of_share"),
        F.explode(F.sequence(F.floor(first / block), F.floor(last / block))).alias("in_block"))

    def search(key: tuple, asked: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(near):
            candidates, ranks = _matrix(near.embedding), near["rank"].to_numpy()
            step = max(1, (1 << 22) // len(near))
            for start in range(0, len(asked), step):
                some = asked.iloc[start:start + step]
                allowed = np.abs(some["rank"].to_numpy()[:, None] - ranks) <= window
                query, vector, score = nearest_in(_matrix(some.embedding), candidates, allowed, k + 1)
                found.append(pd.DataFrame({"query": some["query"].to_numpy()[query], "score": score,
                                           "ids": near.ids.to_numpy()[vector]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "score": [], "ids": []})

    return queries.groupBy("on_curve", "in_block", "of_share").cogroup(
        vectors.groupBy("curve", "block", "share")).applyInPandas(search, "query string, score double, ids array<long>")


def search_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, curves: int = 4,
                      recall: float = 0.95) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k nearest found for each query row, nearest first.

    ``vectors`` has vec_id and embedding; score is the Euclidean distance in double
    precision.  Ties go to the smaller vec_id.  Rows with a null id, or a vector
    that is null, empty, zero, of an unusual length or holds a null or non-finite
    component, take no part.  Repeated rows count once; a repeated id with different
    vectors is searched for each of them.  Without queries the result is empty.
    """
    folder = job_dir(vectors.sparkSession, "neighbours")
    rows = _usable(vectors)
    queries = rows.where(is_query).select("vec_id", "code").distinct()
    distinct = write_parquet(_distinct_vectors(rows, queries, k), f"{folder}/distinct")
    sample = distinct.select("code", "embedding").orderBy("code").limit(FITTED).toPandas()
    if distinct.where("asked").isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ranks = _ranks(distinct, fit_curves(_matrix(sample.embedding), curves), f"{folder}/curves")
    points = write_parquet(distinct.join(ranks, "code"), f"{folder}/points")
    found = write_parquet(_search_blocks(points, _measured_window(points, k, recall), k), f"{folder}/found")

    each = found.select(F.col("query").alias("code"), "score", F.explode("ids").alias("vec_id")).distinct()
    order = Window.partitionBy("code").orderBy("score", "vec_id")
    answers = each.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).groupBy("code").agg(
        F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("nearest"))
    # Many queries may have the same vector; their rows are split over parts.
    parted = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(256)))
    spread = parted.select("code", "part").distinct().join(answers, "code")
    others = F.filter("nearest", lambda x: x["vec_id"] != F.col("query_id"))
    return parted.withColumnRenamed("vec_id", "query_id").join(spread, ["code", "part"]).select(
        "query_id", F.posexplode(F.slice(others, 1, k)).alias("at", "near")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "near.vec_id", "near.score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return search_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
