"""The quality classifier: held-out accuracy and cases without much to learn from."""

from __future__ import annotations

import os

import numpy as np

from martkit.llm import classifier
from martkit.session import table
from tests.conftest import data_dir

SCHEMA = "doc_id bigint, text string, score string"


def test_held_out_accuracy(spark):
    tables = os.path.join(data_dir(), "sf0.01")
    scored = classifier.score_documents_job(spark, tables)
    rows = scored.join(table(spark, tables, "labels"), "doc_id").where("held_out").collect()
    good = np.array([r.quality for r in rows]) == 1
    scores = np.array([r.score for r in rows])
    assert ((scores >= 0.5) == good).mean() > 0.97
    assert (scores[good][:, None] > scores[~good][None, :]).mean() > 0.98
    assert scored.count() == table(spark, tables, "documents").count()


def test_odd_texts_and_few_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "good words", "x"), (3, "good words", "x"), (None, "!! " * 9, "x")], SCHEMA)
    for labels, want in (([], 1), ([(3, 1)], 1), ([(3, 0), (9, 1), (None, 1), (1, None)], 0)):
        model = classifier.train(docs, spark.createDataFrame(labels, "doc_id bigint, quality int"))
        scored = classifier.with_score(docs, model)
        assert scored.columns == ["doc_id", "text", "score", "predicted"]
        assert {r.predicted for r in scored.collect()} == {want}
        assert classifier.with_score(docs.limit(0), model).collect() == []


def test_repeated_words_are_features():
    twice, thrice = classifier.features(b"a a b"), classifier.features(b"a a a b")
    assert len(thrice) == len(twice) + 1 and set(twice) < set(thrice)
