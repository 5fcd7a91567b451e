"""Nearest neighbours: recall against brute force, exact scores, odd vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def check(spark, vectors, k, recall, monkeypatch=None):
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(9001, None, 0), (9000, [], 0), (9020, [0.0] * 8, 0), (9040, [float("nan")] + [1.0] * 7, 0),
           (9060, [None] + [1.0] * 7, 0), (9080, [float("inf")] + [1.0] * 7, 0), (None, [9.0] * 8, 0), (0, vectors[0].tolist(), 0)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    exact = np.array([v.astype(np.float32) for v in vectors], float)
    hits = 0
    assert sorted(found) == list(range(0, len(vectors), 20))
    for q, got in found.items():
        got.sort()
        scores = exact @ exact[q]
        want = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:k]
        assert [r for r, _, _ in got] == list(range(1, len(want) + 1))
        assert all(abs(s - scores[i]) < 1e-12 for _, i, s in got)
        assert [(-s, i) for _, i, s in got] == sorted((-s, i) for _, i, s in got)
        for (_, i, s), (_, j, t) in zip(got, got[1:]):
            if (exact[i] == exact[j]).all():
                assert s == t and i < j
        hits += len({i for _, i, _ in got} & {i for _, i in want})
    assert hits >= recall * sum(map(len, found.values()))


def test_recall_with_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_BLOCK", 400)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 20)
    monkeypatch.setattr(neighbours, "QUERIES_AT_ONCE", 7)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 8)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[700:900] = vectors[700]  # ties
    check(spark, vectors, 20, 0.9)


@pytest.mark.parametrize("n", [500, 2000, 7000])
def test_recall_in_many_dimensions(spark, n):
    vectors = np.random.default_rng(3).standard_normal((n, 64))
    check(spark, vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 20, 0.97)


def test_fewer_rows_than_asked_for(spark):
    check(spark, np.random.default_rng(2).standard_normal((7, 8)), 20, 1)


def test_no_vectors(spark):
    assert neighbours.nearest(spark.createDataFrame([], SCHEMA), F.lit(True), 5).count() == 0
