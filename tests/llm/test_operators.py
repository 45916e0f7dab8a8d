"""Training-data operators on small tables with odd rows.  All texts are made up for the test."""

import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from apsis.llm.bin_packing import pack_documents
from apsis.llm.bpe_stream import StreamingBpe
from apsis.llm.cuckoo_dedup import CuckooIndex, find_copies
from apsis.llm.jaccard_join import near_duplicate_groups
from apsis.llm.language_id import identify_language
from apsis.llm.license_scan import TEMPLATES, scan_licenses
from apsis.llm.packed_ids import pack_ids, unpack_ids
from apsis.llm.preference_format import format_preferences
from apsis.llm.rule_cascade import apply_quality_rules, repeated_words
from apsis.llm.token_ids import default_vocabulary
import corpus_pipeline
from apsis.llm import jaccard_join
from apsis.sinks.files import write_parquet
from corpus_pipeline import drop_near_copies

LONG = " ".join(f"word{i}" for i in range(100))
NEAR = LONG.replace("word50 ", "other ")
TEXTS = [(1, LONG), (2, LONG.upper()), (3, NEAR), (4, None), (5, ""), (6, "a b"), (7, "A B"), (None, "alone"),
         (8, "Released under the MIT License."), (8, "Released under the MIT License."),
         (9, "12 34"), (10, "x" * 20000)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in TEXTS], "doc_id long, text string, score string")


def test_exact_copies(docs):
    rows = {r.doc_id: r for r in find_copies(docs).collect()}
    assert (rows[1].keep_id, rows[1].group_size, rows[1].kept) == (2, 2, False)
    assert rows[4].keep_id == 5 and rows[5].kept and rows[3].group_size == 1
    assert rows[4].text_sha256 == hashlib.sha256(b"").hexdigest()


def test_cuckoo_index_grows_and_deletes():
    index, keys = CuckooIndex(2), [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    for i, key in enumerate(keys):
        index.put(key, i)
    assert all(index.delete(k) for k in keys[::2]) and not index.delete(keys[0])
    assert [index.get(k) for k in keys[:4]] == [None, 1, None, 3]
    assert len(list(index.items())) == 1500


def test_near_copies(docs):
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, None: None, 8: 8, 9: 9, 10: 10}


def test_chain_of_near_copies_is_one_group(spark):
    """Neighbours link, but texts three steps apart do not."""
    chain = [(i, " ".join(f"w{k}" for k in range(5 * i, 5 * i + 100))) for i in range(30)]
    rows = spark.createDataFrame(chain + [(99, "w50 w51 w52 w53 w54 alone")], "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(rows).collect()}
    assert groups == {i: 0 for i in range(30)} | {99: 99}


def test_a_common_phrase_makes_no_candidates(spark, monkeypatch):
    """Only near copies are compared, even where counts tell no shingle from another."""
    def text(i, changed=None):
        words = [f"w{i}x{k}" for k in range(200)]
        words[100:105] = [f"phrase{i // 2}x{k}" for k in range(5)]
        return " ".join("other" if k == changed else word for k, word in enumerate(words))

    written = {}
    monkeypatch.setattr(jaccard_join, "slot_counts", lambda documents, width: np.zeros(jaccard_join.SLOTS, np.int64))
    monkeypatch.setattr(jaccard_join, "write_parquet",
                        lambda df, path: written.setdefault(path.split("/")[-1], write_parquet(df, path)))
    rows = spark.createDataFrame([(i, text(i)) for i in range(60)] + [(99, text(0, 20))], "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(rows).collect()}
    assert groups == {i: i for i in range(60)} | {99: 0}
    assert written["shared"].select("node").distinct().count() == 2


def test_a_large_group_is_not_compared_with_each_outlier(spark, monkeypatch):
    """Heavily changed copies resemble only some of a group: a few members drawn from it settle most of them."""
    def text(i):
        places = np.random.default_rng(i).choice(150, 3 if i % 10 == 9 else 2, replace=False)
        return " ".join(f"new{i}x{k}" if k in places else f"w{k}" for k in range(150))

    met, candidates = [], jaccard_join._candidates
    monkeypatch.setattr(jaccard_join, "_candidates",
                        lambda rows, percent: met.append(rows.count()) or candidates(rows, percent))
    rows = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id long, text string").coalesce(1)
    assert {r.component_id for r in near_duplicate_groups(rows).collect()} == {0}
    assert sum(met[1:]) < met[0] / 4


def test_large_ids_beside_a_missing_one_stay_exact(spark):
    ids = [2 ** 60 + 1, None]
    rows = spark.createDataFrame([(i, LONG) for i in ids], "doc_id long, text string").coalesce(1)
    assert [r.doc_id for r in apply_quality_rules(rows).collect()] == ids
    assert {r.doc_id for r in near_duplicate_groups(rows).collect()} == set(ids)


def test_one_row_of_each_near_copy_group_stays(spark):
    """Ids repeated over different texts, or missing, neither lose a document nor keep a copy."""
    def text(name, changed=None):
        return " ".join("other" if i == changed else f"{name}{i}" for i in range(100))

    rows = [(1, text("a")), (5, text("a", 50)), (5, text("b")), (5, text("c")), (5, text("c", 50)),
            (None, text("d")), (None, text("d", 50)), (None, text("e")), (None, text("b", 50)), (7, None), (7, "")]
    left = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    groups = sorted((str(r.doc_id), (r.text or "-")[0]) for r in left)
    assert groups == [("1", "a"), ("5", "b"), ("5", "c"), ("7", "-"), ("7", "-"), ("None", "d"), ("None", "e")]


def _plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def test_near_copies_join_without_the_driver(docs, monkeypatch):
    """Sizes are estimates: a table that seems small enough to broadcast may not be."""
    plans = []
    monkeypatch.setattr(jaccard_join, "write_parquet", lambda df, path: plans.append(_plan(df)) or write_parquet(df, path))
    plans.append(_plan(near_duplicate_groups(docs)))
    assert any("SortMergeJoin" in plan for plan in plans) and not any("BroadcastHashJoin" in plan for plan in plans)


def test_sources_of_many_dropped_rows_are_not_broadcast(spark, docs, monkeypatch):
    few = drop_near_copies(spark, docs, "")
    monkeypatch.setattr(corpus_pipeline, "FEW", 0)
    many = drop_near_copies(spark, docs, "")
    assert "BroadcastHashJoin" in _plan(few) and "BroadcastHashJoin" not in _plan(many)
    assert sorted(map(str, few.collect())) == sorted(map(str, many.collect()))


def test_packing_covers_every_token_once(docs):
    rows = pack_documents(docs, default_vocabulary(), capacity=64).toPandas()
    assert len(rows) >= len(TEXTS)
    for _, group in rows.sort_values("offset").groupby("sequence_id"):
        assert group.offset.tolist() == [0, *group.length.cumsum()[:-1]] and group.length.sum() <= 64


@pytest.mark.parametrize("ids", [[], [5], [7] * 3000, [*range(2000), 4294967295, 0]])
def test_packed_ids_round_trip(ids):
    assert unpack_ids(pack_ids(np.array(ids, "<u4"))).tolist() == ids


def test_stream_encodes_like_the_tokenizer():
    path = default_vocabulary()
    coder, whole = StreamingBpe(path), Tokenizer.from_file(os.fspath(path))
    for text in ["", "a b  c\n\n", "thheth" * 900, "é" * 900, " " * 700 + "x", "a<|endoftext|>b", "=-" * 900]:
        ids = [i for block in coder.encode(text) for i in block]
        assert ids == whole.encode(text, add_special_tokens=False).ids
        assert "".join(coder.decode([[i] for i in ids])) == text


def test_rules_and_languages_keep_odd_rows(docs):
    kept = {r.doc_id: r.kept for r in apply_quality_rules(docs).collect()}
    assert kept[1] and not kept[4] and not kept[10]
    assert repeated_words(b"a b c a b c".split()) == 6 and repeated_words(b"a a a a".split()) == 4
    assert {r.lang_pred for r in identify_language(docs, None).collect()} == {"und"}


def test_license_notice(docs):
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert (rows[8].labels, rows[8].n_base, rows[8].score) == ("mit", 0, 1.0)
    assert (rows[4].n_words, rows[4].labels, rows[4].first_word) == (0, "", None)


def test_license_notice_is_a_short_run_of_words(spark):
    """Line breaks do not split a notice, and words far apart do not make one."""
    grant, bsd = TEMPLATES["mit-grant"].split(), TEMPLATES["bsd"].split()
    far = "released {0} under {0} the {0} mit {0} license".format("filler " * 20)
    texts = ["# " + " ".join(grant[:13]) + "\n# " + " ".join(grant[13:]),
             " ".join(bsd[:10]) + "\n" + " ".join(bsd[10:]),
             far, "filler " * 5000 + "released under the terms of the\nMIT license" + " filler" * 500]
    # The same notice at many places, so that some cross the ends of blocks.
    texts += ["filler " * n + TEMPLATES["mit-grant"] + " filler" * 400 for n in range(300, 380, 7)]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    labels = {r.doc_id: r.labels for r in rows}
    assert [labels[i] for i in range(4)] == ["mit-grant", "bsd", "", "mit"]
    assert {labels[i] for i in range(4, len(texts))} == {"mit-grant"}


def test_preferences_share_the_common_turns(spark):
    schema = "conv_id int, turn int, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", "good"), (2, 0, "user", None)], schema)
    rejected = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", "bad"), (2, 0, "user", "")], schema)
    one, two = format_preferences(chosen, rejected).orderBy("conv_id").collect()
    assert one.prompt == "<|user|>\nq\n" and one.chosen[0].train and "bad" in one.rejected[0].text
    assert two.n_prompt_turns == 1 and two.chosen == [] == two.rejected


def test_empty_table(docs):
    none = docs.limit(0)
    for job in (find_copies, near_duplicate_groups, scan_licenses, apply_quality_rules,
                lambda d: pack_documents(d, default_vocabulary())):
        assert job(none).count() == 0
