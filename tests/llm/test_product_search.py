"""Approximate search against all inner products."""

import math

import numpy as np
import pytest

from talentlake.llm import product_search
from talentlake.llm.product_search import nearest_by_product

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def table(spark, vectors, ids=None):
    rows = [(i if ids is None else ids[i], None if v is None else [None if x is None else float(x) for x in v], 0, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def exact(vectors, step, k):
    """All neighbours by adding the products one by one."""
    vectors = np.asarray(vectors, np.float32).astype(float)
    out = {}
    for q in range(0, len(vectors), step):
        scores = np.zeros(len(vectors))
        for d in range(vectors.shape[1]):
            scores += vectors[q, d] * vectors[:, d]
        order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:k]
        out[q] = [(int(i), scores[i]) for i in order]
    return out


def recall(rows, want):
    found = {}
    for row in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert found.keys() == want.keys()
    for got in found.values():
        assert got == sorted(got, key=lambda x: (-x[1], x[0]))
    scores = {q: dict(v) for q, v in want.items()}
    assert all(scores[q][i] == s for q, got in found.items() for i, s in got if i in scores[q])
    return np.mean([len({i for i, _ in want[q]} & {i for i, _ in found[q]}) / len(want[q]) for q in want])


@pytest.mark.parametrize("shape", ["even", "clustered", "uneven lengths"])
def test_recall_on_many_vectors(spark, monkeypatch, shape):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 64))
    if shape == "clustered":
        vectors = rng.normal(size=(40, 64))[rng.integers(0, 40, 4000)] + 0.4 * vectors
        vectors[:1300] = vectors[0]  # one vector is a third of all rows
    if shape == "uneven lengths":
        vectors *= rng.lognormal(size=(4000, 1))
    monkeypatch.setattr(product_search, "GROUP_ROWS", 150)
    assert recall(nearest_by_product(table(spark, vectors)).collect(), exact(vectors, 20, 20)) >= 0.9


def test_few_vectors_are_compared_in_full(spark):
    vectors = np.random.default_rng(1).integers(-2, 3, (60, 5)) + 0.5
    assert recall(nearest_by_product(table(spark, vectors), 3, 4).collect(), exact(vectors, 3, 4)) == 1


def test_odd_vectors_take_no_part(spark):
    vectors = [[1, 0], [1, 1], None, [0, 0], [math.nan, 1], [math.inf, 1], [None, 1], [2], []]
    got = nearest_by_product(table(spark, vectors), 1).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(0, 7, 2), (0, 1, 1), (1, 7, 2), (1, 0, 1), (7, 0, 2), (7, 1, 2)]


def test_rows_of_one_id_count_once(spark):
    got = nearest_by_product(table(spark, [[1, 0], [3, 0], [3, 0], [2, 0], [9, 9]], [20, 5, 5, 5, None])).collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(20, 5, 3)]


def test_empty_table(spark):
    assert nearest_by_product(table(spark, [])).count() == 0
