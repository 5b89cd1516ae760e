"""Nearest vectors: recall and scores against brute force, and vectors that take no part."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from reelscan.llm.nearest_vectors import nearest_embeddings, nearest_vectors


def test_recall_and_scores(spark, mid_root):
    rows = spark.read.parquet(f"{mid_root}/embeddings.parquet").collect()
    vectors = {r.vec_id: np.array(r.embedding, float) for r in rows if r.embedding and np.any(r.embedding)}
    got: dict[int, list] = {}
    for r in sorted(nearest_embeddings(spark, mid_root).collect()):
        got.setdefault(r.query_id, []).append(r)
    assert set(got) == {i for i in vectors if i % 20 == 0}
    hits = 0
    for q, found in got.items():
        want = sorted(((-float(v @ vectors[q]), i) for i, v in vectors.items() if i != q))[:20]
        hits += len({i for _, i in want} & {r.vec_id for r in found})
        assert [r.rank for r in found] == list(range(1, 21))
        assert all(abs(r.score - vectors[q] @ vectors[r.vec_id]) < 1e-9 for r in found)
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
    assert hits >= 0.9 * 20 * len(got)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 5.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [1.0, 1.0, 1.0]), (None, [1.0, 1.0]), (9, [-1.0, 0.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int")
    got = nearest_vectors(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 9, -1.0)]
    assert nearest_vectors(vectors.limit(0), F.col("vec_id") == 0).count() == 0
