"""N-gram Jaccard join with several global token orders.

Two texts link when their sets of word shingles have a Jaccard similarity of
at least the threshold.  If they do, their shortest sufficient prefixes share
a shingle under any global order, so a candidate pair must do so under two
orders, and agree in length and bitmap, before its sets are compared.  Both
orders put rare shingles first, by counts over all documents.  Of most documents
only the prefix and the bitmap are kept: whole sets are taken from the texts once
more, for the documents of pairs whose bitmaps agree.

Tables that grow with the documents are joined by sorting both sides.  Their
estimated sizes leave out what an explode adds, so Spark could otherwise send a
large one through the driver.

Groups of near copies are never expanded into all pairs.  The first round
links each prefix shingle's documents to a few leaders.  A document may resemble
many members of a group but none of these.  So where a shingle's largest component
is large, the second round compares the documents outside it with members drawn
anew for each shingle.  The third compares documents that are still in different
components, but only those outside a shingle's largest component with the rest;
every link between components is found that way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from apsis.llm.row_keys import with_source
from apsis.llm.small_batches import small_batches, with_columns
from apsis.operators.components import connected_components
from apsis.session import job_dir
from apsis.sinks.files import write_parquet
from apsis.sources.tables import read_table

SLOTS = 1 << 18
BITMAP_LONGS = 16
LEADERS = 8
DRAWN = 64
MARGIN = 50
FILTER_BITS = 1 << 24
PORTION = 1 << 18


def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size, base, np.uint64)))


class WordHashes:
    """Hashes of all words of many texts at once.

    A-Z are lower-cased and ASCII white space separates words.  A word's hash is a
    polynomial in its bytes modulo 2**64, read off running totals over all bytes.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, seed: int = 0):
        self.values = np.random.default_rng(seed).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.values[65:91] = self.values[97:123]
        self.is_letter = np.ones(256, bool)
        self.is_letter[[9, 10, 11, 12, 13, 32]] = False
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        self.up, self.down = _powers(self.BASE, size), _powers(pow(self.BASE, -1, 1 << 64), size)

    def of_texts(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words, in order, and the number of words up to the end of each text."""
        encoded = [(text or "").encode("utf-8", "replace") for text in texts]
        data = np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)
        if len(data) > len(self.up):
            self._grow(2 * len(data))
        edges = np.flatnonzero(np.diff(self.is_letter[data])) + 1
        starts, ends = edges[::2], edges[1::2]
        totals = np.cumsum(self.values[data] * self.up[:len(data)])
        codes = (totals[ends - 1] - totals[starts - 1]) * self.down[starts]
        codes ^= codes >> np.uint64(32)
        return codes, np.searchsorted(starts, np.cumsum([len(text) + 1 for text in encoded]))


def _runs(codes: np.ndarray, span: int) -> np.ndarray:
    """A 64-bit hash of each run of ``span`` words."""
    mixed = np.full(max(0, len(codes) - span + 1), span, np.uint64)
    for j in range(span):
        mixed = (mixed ^ codes[j:j + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def shingle_sets(texts: Iterable[str | None], width: int, hashes: WordHashes) -> Iterator[np.ndarray]:
    """For each text, the distinct hashes of its ``width``-word shingles, ascending.

    A shorter text is one shingle; a text without words has none.
    """
    codes, ends = hashes.of_texts(texts)
    runs, start = _runs(codes, width), 0
    for end in ends.tolist():
        short = end - start < width
        found = np.sort(_runs(codes[start:end], max(1, end - start)) if short else runs[start:end - width + 1])
        start = end
        yield found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def _portions(batch: pa.RecordBatch) -> Iterator[pd.Series]:
    """The texts in turn, about PORTION characters together or one longer text."""
    texts = pd.Series(batch.column("text").to_pylist(), dtype=object)
    yield from (some for _, some in texts.groupby(texts.str.len().fillna(0).cumsum() // PORTION))


def _array_of(rows: DataFrame, size: int) -> np.ndarray:
    """An array with the numbers of (place, number) ``rows``, which reach the driver as packed bytes."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places, numbers = (batch[c].to_numpy(np.int64).tobytes() for c in batch.columns)
            yield pd.DataFrame({"places": [places], "numbers": [numbers]})

    found = np.zeros(size, np.int64)
    for places, numbers in rows.mapInPandas(pack, "places binary, numbers binary").collect():
        found[np.frombuffer(places, np.int64)] = np.frombuffer(numbers, np.int64)
    return found


def slot_counts(documents: DataFrame, width: int) -> np.ndarray:
    """Shingle counts over all documents, in SLOTS hash slots: a fixed 2 MB at any size.

    Texts shorter than a shingle are left out: the counts only order shingles.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, hashes = np.zeros(SLOTS, np.int64), WordHashes()
        for texts in (some for batch in small_batches(batches) for some in _portions(batch)):
            codes, ends = hashes.of_texts(texts)
            runs = _runs(codes, width)
            # A run that starts less than its width before a text's end goes on into the next text.
            across = (ends[:, None] - np.arange(1, width)).ravel()
            whole = np.ones(len(runs), bool)
            whole[across[(across >= 0) & (across < len(runs))]] = False
            total += np.bincount((runs[whole] % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": used.astype(np.int32), "n": total[used]})

    # Every task sends a row per slot, so a few splits are counted in one task.
    tasks = max(documents.sparkSession.sparkContext.defaultParallelism, documents.rdd.getNumPartitions() // 8)
    rows = documents.select("text").coalesce(tasks).mapInArrow(count, "slot int, n long")
    return _array_of(rows.groupBy("slot").agg(F.sum("n").alias("n")), SLOTS)


def wanted_slots(nodes: DataFrame) -> np.ndarray:
    """One bit for each of FILTER_BITS hash slots that a ``source`` of ``nodes`` falls in: a fixed 2 MB."""
    slot = F.pmod(F.xxhash64("source"), F.lit(FILTER_BITS))
    words = nodes.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(pmod(xxhash64(source), 64) AS INT))")).alias("bits"))
    return _array_of(words, FILTER_BITS // 64)


def _places(counts: np.ndarray, found: np.ndarray) -> np.ndarray:
    """How often each shingle's slot was seen."""
    return counts[(found % np.uint64(SLOTS)).astype(np.int64)]


def _tokens(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _bitmap(found: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit: two sets differ in at least as many shingles as bits."""
    bits = np.bincount((found >> np.uint64(20)).astype(np.int64) % (64 * BITMAP_LONGS), minlength=64 * BITMAP_LONGS)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def _prefix_length(n: int, percent: int, more: int = 0) -> int:
    return min(n, n - -(-percent * n // 100) + 1 + more)


def signatures(documents: DataFrame, counts: Broadcast, width: int, percent: int) -> DataFrame:
    """(source, doc_id, n, set_key, prefix, finer, bitmap).

    ``prefix`` has the 32-bit hashes of the shingles that come first in the first order,
    with one more for every MARGIN shingles than a single common one takes.  ``finer`` has
    8 more bits of each, since many documents would share 32 by chance.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches):
            signed = []
            for found in (found for some in _portions(batch) for found in shingle_sets(some, width, hashes)):
                order = np.argsort(_places(counts.value, found), kind="stable")
                first = found[order[:_prefix_length(len(found), percent, len(found) // MARGIN)]]
                signed.append((len(found), xxhash.xxh3_128_digest(found.tobytes()),
                               _tokens(first), (first >> np.uint64(24)).astype(np.uint8).view(np.int8), _bitmap(found)))
            yield with_columns(batch, ["file", "row", "doc_id"], pd.DataFrame(
                signed, columns=["n", "set_key", "prefix", "finer", "bitmap"]))

    return documents.select("source.*", F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "file long, row long, doc_id long, n long, set_key binary, prefix array<int>, finer array<tinyint>, "
              "bitmap array<long>").select(
        F.struct("file", "row").alias("source"), "doc_id", "n", "set_key", "prefix", "finer", "bitmap")


def whole_sets(documents: DataFrame, nodes: DataFrame, counts: Broadcast, width: int, percent: int) -> DataFrame:
    """(node, n, tokens, other_prefix) of the documents of ``nodes`` (source, node).

    ``other_prefix`` comes first in the second order, which differs among equally
    common shingles.  Texts are not shuffled: a filter of fixed size tells while they
    are read which may be wanted, and the join with ``nodes`` drops the others.
    """
    wanted = documents.sparkSession.sparkContext.broadcast(wanted_slots(nodes))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches):
            slot = batch.column("slot").to_numpy()
            batch = batch.filter(pa.array((wanted.value[slot >> 6] >> (slot & 63) & 1) == 1))
            if not batch.num_rows:
                continue
            rows = []
            for found in (found for some in _portions(batch) for found in shingle_sets(some, width, hashes)):
                band = np.log2(_places(counts.value, found) + 1).astype(np.int64)
                other = np.lexsort((~found, band))[:_prefix_length(len(found), percent)]
                rows.append((len(found), _tokens(found), _tokens(found[other])))
            yield with_columns(batch, ["file", "row"], pd.DataFrame(rows, columns=["n", "tokens", "other_prefix"]))

    signed = documents.select("source.*", F.pmod(F.xxhash64("source"), F.lit(FILTER_BITS)).alias("slot"), "text") \
        .mapInArrow(sign, "file long, row long, n long, tokens array<int>, other_prefix array<int>")
    return nodes.select("node", "source.*").hint("merge").join(signed, ["file", "row"]).drop("file", "row")


def shared_shingles(classes: DataFrame, percent: int) -> DataFrame:
    """(token, node, n, unseen, rest) of the prefix shingles by which documents can find each other.

    ``unseen`` is the number of shingles outside the prefix.  ``rest`` counts the
    document's repeated prefix shingles from this one on, rarest first.  Similar
    documents share more of them than the shorter one's margin, so the first that they
    share is not among the last of either.  A few phrases in common thus make no pair.
    """
    entries = classes.select("node", "n", F.explode(F.arrays_zip("prefix", "finer")).alias("at")).select(
        "node", "n", (F.col("at.prefix").cast("long") * 256 + F.col("at.finer")).alias("token"))
    repeated = entries.withColumn("found", F.count(F.lit(1)).over(Window.partitionBy("token"))).where("found > 1")
    rest = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("found"), F.desc("token")))
    shortest = f"({percent} * n + 99) DIV 100"  # the fewest shingles of a similar document
    return repeated.withColumn("rest", rest).where(f"rest > {shortest} DIV {MARGIN}").select(
        "token", "node", "n", F.expr(f"CAST(greatest(0, {shortest} - 1 - n DIV {MARGIN}) AS INT)").alias("unseen"), "rest")


def _candidates(met: DataFrame, percent: int) -> DataFrame:
    """Distinct (u, v) of documents that share a prefix shingle and may meet the threshold.

    A row has a document's (node, n, unseen, rest) and the ``other`` one's.  If the
    shingle is the first that they share, no more can be common than the ``rest`` of
    either and what lies outside a prefix.
    """
    common = F.least("rest", "other.rest") + F.greatest("unseen", "other.unseen")
    return (met.where(100 * F.least("n", "other.n") >= percent * F.greatest("n", "other.n"))
            .where((100 + percent) * common >= percent * (F.col("n") + F.col("other.n")))
            .select(F.least("node", "other.node").alias("u"), F.greatest("node", "other.node").alias("v"))
            .distinct())


def _with_ends(pairs: DataFrame, documents: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``columns`` of both documents of each (u, v) pair, as u_<name> and v_<name>."""
    for end in ("u", "v"):
        pairs = pairs.join(documents.select(F.col("node").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in columns])
                           .hint("merge"), end)
    return pairs


def _alike(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The (u, v) pairs whose bitmaps differ in no more bits than the threshold allows."""
    differing = sum((F.bit_count(F.col("u_bitmap")[i].bitwiseXOR(F.col("v_bitmap")[i]))
                     for i in range(BITMAP_LONGS)), F.lit(0))
    return (_with_ends(pairs, classes, ["n", "bitmap"])
            .where((100 + percent) * differing <= (100 - percent) * (F.col("u_n") + F.col("v_n"))).select("u", "v"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (u, v) pairs whose sets meet the threshold."""
    common = F.size(F.array_intersect("u_tokens", "v_tokens"))
    return (_with_ends(pairs, sets, ["n", "other_prefix", "tokens"])
            .where(F.arrays_overlap("u_other_prefix", "v_other_prefix"))
            .where(100 * common >= percent * (F.col("u_n") + F.col("v_n") - common)).select("u", "v"))


def _between_components(shared: DataFrame, grouped: DataFrame) -> DataFrame:
    """Rows of the shingles that occur in several components.

    ``component`` is the row's own, ``largest`` the shingle's largest one, with so many ``members``.
    """
    placed = shared.join(grouped.hint("merge"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (placed.groupBy("token", "component").agg(F.count(F.lit(1)).alias("members"))
             .groupBy("token").agg(F.max_by("component", F.struct("members", "component")).alias("largest"),
                                   F.max("members").alias("members"), F.count(F.lit(1)).alias("components"))
             .where("components > 1").drop("components"))
    return placed.join(mixed.hint("merge"), "token")


def _stars(grouped: DataFrame) -> DataFrame:
    """A (u, v) link from each node to its component."""
    return grouped.select(F.col("component").alias("u"), F.col("node").alias("v"))


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    component_id is the smallest doc_id reachable by links.  Texts with equal
    sets are joined as one node.  A null or wordless text links with nothing.
    Rows without a doc_id take part, and have a null component_id only if no
    linked row has an id.  Comparisons use 32-bit shingle hashes, so a wrong
    link needs a hash collision in a pair that misses the threshold by one.
    """
    return near_duplicate_rows(with_source(documents), width, percent).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def near_duplicate_rows(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """(source, doc_id, n_shingles, first) for every row, with ``source`` as by ``with_source``.

    ``first`` has the doc_id and source of the group's first row: the one with the
    smallest doc_id, and of several the smallest source.  Rows without an id come last.
    """
    spark = documents.sparkSession
    folder = job_dir(spark, "near-duplicates")
    counts = spark.sparkContext.broadcast(slot_counts(documents, width))
    signed = write_parquet(signatures(documents, counts, width, percent)
                           .withColumn("row", F.monotonically_increasing_id()), f"{folder}/signatures")
    worded = signed.where("n > 0")
    classes = write_parquet(worded.groupBy("set_key").agg(
        F.min(_place("doc_id", "source")).alias("first"), F.min_by(F.struct(
            F.col("row").alias("node"), "source", F.col("n").cast("int").alias("n"), "prefix", "finer", "bitmap"), "row").alias("one"))
        .select("set_key", "first", "one.*"), f"{folder}/classes")
    part = F.pmod(F.xxhash64("node"), F.lit(LEADERS)).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.lit(LEADERS - 1))).alias("part")

    whole = []

    def linked(candidates: DataFrame, name: str) -> DataFrame:
        """The candidate pairs that meet the threshold; only their documents' sets are built, once."""
        pairs = write_parquet(_alike(candidates, classes, percent), f"{folder}/{name}-pairs")
        ends = pairs.select(F.col("u").alias("node")).unionByName(pairs.select(F.col("v").alias("node"))).distinct()
        for built in whole:
            ends = ends.join(built.select("node").hint("merge"), "node", "left_anti")
        nodes = write_parquet(classes.select("source", "node").join(ends.hint("merge"), "node"), f"{folder}/{name}-nodes")
        whole.append(write_parquet(whole_sets(documents, nodes, counts, width, percent), f"{folder}/{name}-sets"))
        return write_parquet(_linked(pairs, reduce(DataFrame.unionByName, whole), percent), f"{folder}/{name}-links")

    shared = write_parquet(shared_shingles(classes, percent).withColumn("part", part), f"{folder}/shared")
    # A shingle's documents are split over parts, and the first of each part leads.
    leaders = shared.groupBy("token", "part").agg(
        F.min(F.struct("node", "n", "unseen", "rest")).alias("other")).drop("part")
    first = linked(_candidates(shared.join(leaders.hint("merge"), "token").where("node != other.node"), percent), "first")

    grouped = write_parquet(connected_components(first), f"{folder}/first-groups")
    placed = write_parquet(_between_components(shared, grouped), f"{folder}/first-placed")
    large, draw = placed.where(f"members > {DRAWN}"), F.xxhash64("token", "node")
    drawn = large.where("component = largest").groupBy("token", F.pmod(draw, F.lit(DRAWN)).alias("lot")).agg(
        F.min_by(F.struct("node", "n", "unseen", "rest"), draw).alias("other")).drop("lot")
    second = linked(_candidates(large.where("component != largest").join(drawn.hint("merge"), "token"), percent), "second")

    grouped = write_parquet(connected_components(_stars(grouped).unionByName(second)), f"{folder}/second-groups")
    placed = write_parquet(_between_components(placed.drop("component", "largest", "members"), grouped), f"{folder}/second-placed")
    outside = placed.where("component != largest").select(
        "token", F.struct("node", "n", "unseen", "rest").alias("other"), F.col("component").alias("other_component"), parts)
    across = placed.join(outside.hint("merge"), ["token", "part"]).where("component != other_component")
    third = linked(_candidates(across, percent), "third")

    grouped = connected_components(_stars(grouped).unionByName(third))
    nodes = classes.select("set_key", "node", "first").join(grouped.hint("merge"), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = nodes.groupBy("component").agg(F.min("first").alias("first"))
    labels = nodes.drop("first").join(smallest.hint("merge"), "component").select("set_key", "first")
    return _label_rows(signed, labels)


def _place(doc_id: str, source: str) -> Column:
    """Sorts rows by id, then source; those without an id come last."""
    return F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("doc_id"),
                    F.col(source).alias("source"))


def _label_rows(signed: DataFrame, labels: DataFrame, parts: int = 256) -> DataFrame:
    """Give each row its set's label; the rows of a large class are split over ``parts`` keys."""
    part: Column = F.pmod(F.xxhash64("row"), F.lit(parts))
    rows = signed.select("doc_id", "n", "source", F.when(F.col("n") > 0, F.col("set_key"))
                         .otherwise(F.col("row").cast("string").cast("binary")).alias("set_key"),
                         part.alias("part")).repartition("set_key", "part")
    spread = rows.select("set_key", "part").distinct().join(labels.hint("merge"), "set_key")
    return rows.join(spread.hint("merge"), ["set_key", "part"], "left").select(
        "source", "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("first")).otherwise(_place("doc_id", "source")).alias("first"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
