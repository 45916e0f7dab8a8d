"""Neighbour search, tokenizer alignment and dataset manifest against brute force.  All rows are made up."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from apsis.llm.hilbert_search import hilbert_keys, search_neighbours
from apsis.llm.merkle_manifest import check_leaves, hex_text, prove_rows, row_digest
from apsis.llm.token_alignment import TokenizerPair, score_alignments
from apsis.llm.token_ids import TokenIds, default_vocabulary


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_neighbours_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = {i: (rng.normal(size=8) + 9 * (i % 5)).tolist() for i in range(600)}
    vectors |= {i: vectors[0] for i in range(600, 700)}
    odd = [(1000, None), (1100, [0.0] * 8), (1200, [float("nan")] * 8), (1300, [None] * 8), (1400, [1.0])]
    rows = spark.createDataFrame([*vectors.items(), *odd, (3, vectors[3])], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in search_neighbours(rows, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.score, row.vec_id))
    assert set(found) == {i for i in vectors if i % 100 == 0}
    hits = 0
    for query, near in found.items():
        exact = sorted((float(np.sqrt(((np.array(v) - vectors[query]) ** 2).sum())), i)
                       for i, v in vectors.items() if i != query)[:10]
        assert near == sorted(near) and len(near) == 10
        hits += len({i for _, i in near} & {i for _, i in exact})
    assert hits >= 9 * len(found)
    assert [i for _, i in found[0]] == list(range(600, 610))
    assert search_neighbours(rows.limit(0), F.lit(True)).count() == 0


def test_alignment_equals_brute_force(spark):
    texts = ["Hello, tokenizers!", "Hello again", "naïve 😀 café\n\n  x", "a<|endoftext|>b <s>", "▁ odd", None, "", " "]
    vocabulary, model = default_vocabulary(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pair, links, groups = TokenizerPair(vocabulary, model), {}, {}
    for number, text in enumerate(texts):
        ends, at = [], []
        for ids, tokens in zip(pair.encode(text), (pair.token_a, pair.token_b)):
            ends.append(np.cumsum([len(tokens[i]) for i in ids]).tolist())
            at.append(list(zip([0, *ends[-1]], ends[-1], ids)))
        links[number] = [(a, b) for s, e, a in at[0] for t, f, b in at[1] if s < f and t < e]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups[number] = ";".join("|".join(",".join(str(i) for _, e, i in side if low < e <= high) for side in at)
                                  for low, high in zip([0, *cuts], cuts))
    held = Counter(p for found in links.values() for p in set(found))
    best = {a: max(n for (other, _), n in held.items() if other == a) for a, _ in held}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in score_alignments(rows, vocabulary, model).collect():
        own, text = links[row.doc_id], groups[row.doc_id]
        assert (row.n_links, row.count_sum) == (len(own), sum(held[p] for p in own))
        assert row.n_best == sum(held[p] == best[p[0]] for p in own)
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if text else "")
    assert groups[4] == groups[5] == "" != groups[3]
    assert score_alignments(rows.limit(0), vocabulary, model).count() == 0


def test_long_runs_of_blanks_get_the_librarys_ids():
    text = "a" + "\n" * 2_000_000 + "b<|endoftext|>"
    whole = Tokenizer.from_file(default_vocabulary()).encode(text, add_special_tokens=False).ids
    assert TokenIds(default_vocabulary()).encode(text, 7).tolist() == [*whole, 7]


def _root(nodes: list[str], fan_out: int) -> str:
    while len(nodes) > 1:
        nodes = [hashlib.sha256("".join(nodes[i:i + fan_out]).encode()).hexdigest()
                 for i in range(0, len(nodes), fan_out)]
    return nodes[0]


def test_manifest_roots_and_changed_rows(spark):
    rows = [(i, lang, f"text {i}") for i, lang in enumerate(["en"] * 11 + [None] * 4 + [""] + ["é"] * 2)]
    rows += [(3, "en", "text 3"), (None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn(
        "leaf", row_digest(F.col("doc_id"), F.col("text")))
    for fan_out in (2, 3):
        proofs = prove_rows(table, "leaf", "lang", ["doc_id"], fan_out)
        changed = F.when(F.col("row.doc_id") == 5, row_digest(F.lit(5), F.lit("other"))).otherwise(F.col("leaf"))
        got = check_leaves(proofs, changed).select(
            "row.*", *[hex_text(F.col(c)).alias("hex_" + c) for c in ("root", "subroot")],
            hex_text(proofs["leaf"]).alias("hex_leaf"), "verified").collect()
        assert len(got) == len(rows) and {r.doc_id for r in got if not r.verified} == {5}
        trees = defaultdict(list)
        for r in sorted(got, key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
            trees[r.lang].append(r.hex_leaf)
        roots = {lang: _root(leaves, fan_out) for lang, leaves in trees.items()}
        assert all(r.hex_subroot == roots[r.lang] for r in got)
        assert {r.hex_root for r in got} == {_root([roots[lang] for lang in (None, "", "en", "é")], fan_out)}
    assert prove_rows(table.limit(0), "leaf", "lang", ["doc_id"]).count() == 0
