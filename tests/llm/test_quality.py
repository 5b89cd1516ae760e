"""The factorisation machine: its linear-time score, held-out accuracy and odd rows."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from reelscan.llm import quality


def test_linear_score_equals_the_sum_over_pairs():
    rng = np.random.default_rng(1)
    model = quality.FactorisationMachine(0.3, rng.normal(size=quality.FEATURES), rng.normal(size=(quality.FEATURES, 4)))
    texts = [(np.array([3, 8, 20]), np.array([0.5, 1.0, -2.0])), (np.array([1]), np.array([2.0]))]
    for text, margin in zip(texts, model.terms(*quality._joined(texts))[0], strict=True):
        pairs = sum(model.factors[i] @ model.factors[j] * x * y for (i, x), (j, y) in combinations(list(zip(*text, strict=True)), 2))
        assert np.isclose(margin, 0.3 + text[1] @ model.weights[text[0]] + pairs)


def test_held_out_documents_are_told_apart(spark, mid_root):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{mid_root}/labels.parquet").collect()}
    rows = quality.quality_scores(spark, mid_root).collect()
    assert len(rows) == spark.read.parquet(f"{mid_root}/documents.parquet").count()
    tested = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) in (0, 1)]
    good, bad = ([s for s, label in tested if label == want] for want in (1, 0))
    assert np.mean([(a > b) + (a == b) / 2 for a in good for b in bad]) > 0.9
    assert all(r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, None, 0.1), (None, "", 0.2), (2, "word " * 5, 0.3), (2, "word", 0.4)], "doc_id long, text string, quality_score double")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    model = quality.train_quality_model(documents, labels)
    assert [r.quality_score for r in quality.score_quality(documents, model).collect()] == [0.5] * 4
    assert quality.score_quality(documents.limit(0), model).count() == 0
