"""Language and quality models: trained on some documents, judged on others.  All texts are made up for the test."""

import random

import pytest

from apsis.llm.language_id import UNDETERMINED, identify_language, train_language_model
from apsis.llm.pairwise_quality import rank_threshold, score_quality, train_quality_ranker

WORDS = {"en": "the and with house water which river through night morning".split(),
         "de": "und der nicht haus wasser welche durch nacht schön straße".split(),
         "fr": "le et avec maison eau laquelle rivière nuit été où".split()}


def _prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_language_is_learned_from_whole_texts_and_predicted_on_others(spark):
    rng = random.Random(3)
    blank = "0 " * 2000  # each text says its language only far from its start
    rows = [(3 * i + k, blank + _prose(rng, lang, 400), lang) for i in range(40) for k, lang in enumerate(WORDS)]
    rows += [(None, "the end", "en"), (500, None, "de"), (501, "", "fr"), (502, "the night", None)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == sorted(WORDS)
    others = [(lang, _prose(rng, lang, n), "clash") for lang in WORDS for n in (20, 60, 3000)]
    others += [(UNDETERMINED, text, "clash") for text in (None, "", "12 34 ...")]
    found = identify_language(spark.createDataFrame(others, "want string, text string, lang_pred string"), model)
    rows = found.collect()
    assert [r.want for r in rows] == [r.lang_pred for r in rows]
    assert all(0 <= r.lang_score <= 1 for r in rows)


def test_no_labelled_text_gives_no_model(spark):
    rows = spark.createDataFrame([(1, None, "en"), (2, "text", None), (3, "12", "en")],
                                 "doc_id long, text string, lang string")
    assert train_language_model(rows) is None
    assert identify_language(rows, None).where("lang_pred != 'und' OR lang_score != 0").count() == 0


@pytest.fixture(scope="module")
def rated(spark):
    """Every fourth document is junk; half of all are labelled."""
    rng = random.Random(5)
    junk = lambda: " ".join(rng.choice(["$$$", "BUY", "!!!", "###"]) for _ in range(60))
    docs = [(i, junk() if i % 4 == 1 else _prose(rng, "en", 60)) for i in range(400)]
    documents = spark.createDataFrame(docs + [(900, None), (901, ""), (None, "lost")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0 if i % 4 == 1 else 1) for i in range(200)] + [(201, None), (None, 1)],
                                   "doc_id long, quality int")
    return documents, labels


def test_quality_is_learned_and_predicted_on_others(rated):
    documents, labels = rated
    rows = score_quality(documents, labels, train_quality_ranker(documents, labels, per_label=30)).collect()
    assert len(rows) == 403 and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.doc_id is not None and 200 <= r.doc_id < 400]
    assert all((r.score >= 0.5) == (r.doc_id % 4 != 1) for r in unseen)


def test_threshold_covers_all_labelled_documents(spark):
    ranked = spark.createDataFrame([(i, float(i)) for i in range(5000)], "doc_id long, rank double")
    labels = ranked.selectExpr("doc_id", "int(doc_id >= 1234) AS quality")
    assert rank_threshold(ranked, labels) == 1233.5
    assert rank_threshold(ranked, labels.where("doc_id < 0")) == 0.0


def test_one_label_alone_gives_even_scores(rated):
    documents, labels = rated
    only = labels.where("quality = 1")
    assert train_quality_ranker(documents, only) is None
    assert {r.score for r in score_quality(documents, only, None).collect()} == {0.5}
