"""Classifiers trained and judged on invented documents; the held-out fold is never seen in training."""

import numpy as np
import pyarrow as pa

from scholarmail.llm.language_id import identify_language, language_profiles
from scholarmail.llm.quality_classifier import _lists, keep_good, score_quality, train_quality
from scholarmail.llm.samples import fold, labelled_sample
from scholarmail.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import frame, odd_texts, words

LABELS = "doc_id long, quality int, toxic int"


def accuracy(scored, label, folds, held_out):
    rows = scored.where(fold("doc_id", folds) == held_out).collect()
    assert rows and all(0 <= r.score <= 1 for r in rows)
    return sum(r.predicted == label(r.doc_id) for r in rows) / len(rows)


def test_quality_on_held_out_documents(spark):
    texts = [" ".join(w + ("%%% " if i % 3 == 0 else "") for w in words(i, 80)) for i in range(240)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 != 0), None) for i in range(240)] + [(None, 1, 1), (9999, 0, 0)], LABELS)
    model = train_quality(docs, labels)
    assert accuracy(score_quality(docs, model), lambda i: int(i % 3 != 0), 3, 1) > 0.95
    kept = keep_good(docs, model)
    assert kept.columns == docs.columns and 150 <= kept.count() <= 170
    odd = score_quality(frame(spark, odd_texts()).selectExpr("*", "'x' as Score"), model)
    assert odd.count() == len(odd_texts()) and odd.columns.count("score") == 1
    assert {r.score for r in score_quality(docs, train_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_toxicity_tolerates_gaps_and_insertions(spark):
    # "blargh" and "zonkwit" are made-up insults for this test.
    bad = ["blargh", "zonkwit"]
    texts = [" ".join(words(i, 40)) + (f" {bad[i // 4 % 2]}. " if i % 4 == 0 else ". ") + " ".join(words(i + 999, 20))
             for i in range(300)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], LABELS)
    model = train_toxicity(docs, labels)
    assert accuracy(score_toxicity(docs, model), lambda i: int(i % 4 == 0), 5, 0) > 0.95
    forms = ["you b.l.a.r.g.h", "a b l a r g h", "zonk-wit", "ZONKWIT!"]
    assert [r.predicted for r in score_toxicity(frame(spark, forms), model).orderBy("doc_id").collect()] == [1] * 4
    assert [r.predicted for r in score_toxicity(frame(spark, odd_texts()), model).collect()] == [0] * len(odd_texts())


def test_languages_on_held_out_documents(spark):
    letters = {"aa": "abcde", "bb": "defgh", "cc": "éèàçü"}
    langs = [list(letters)[i % 3] for i in range(90)]
    docs = frame(spark, [" ".join(words(i, 30, letters[langs[i]])) for i in range(90)], lang=langs)
    profiles = language_profiles(docs.where(fold("doc_id", 3) != 1))
    rows = identify_language(docs.where(fold("doc_id", 3) == 1), profiles).collect()
    assert rows and all(r.lang_pred == r.lang for r in rows)
    none = ["", None, "123 !? 4", "→ ☃"]
    assert [(r.lang_pred, r.score) for r in identify_language(frame(spark, none), profiles).collect()] == [("und", 0.0)] * 4
    assert {r.lang_pred for r in identify_language(docs, {}).collect()} == {"und"}


def test_repeated_documents_do_not_exceed_the_sample(spark):
    docs = spark.createDataFrame([(i % 40, f"text {i % 80}") for i in range(800)] + [(None, "x"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] * 2, "doc_id long, toxic int")
    rows = labelled_sample(docs, labels, "toxic", folds=5, held_out=0, per_class=5).collect()
    assert sorted(r._label for r in rows) == [0] * 5 + [1] * 5 and len({r.doc_id for r in rows}) == 10
    assert all(r.text == min(f"text {r.doc_id}", f"text {r.doc_id + 40}") for r in rows)


def test_training_vectors_are_not_copied():
    rows = [[1, 2, 3], [], [4], [5, 6], [7]]
    parts = pa.array(rows, pa.list_(pa.int32()))
    column = pa.chunked_array([parts.slice(0, 2), parts.slice(2, 2), parts.slice(4)])
    views = _lists(column)
    assert [v.tolist() for v in views] == rows
    memory = parts.values.to_numpy()
    assert all(np.shares_memory(v, memory) for v in views if len(v))
