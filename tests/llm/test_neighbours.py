"""Nearest neighbours against a comparison of all vectors, which are made up for the tests."""

import numpy as np
import pytest

from qalake.llm import neighbours

VECTORS = "vec_id long, embedding array<float>, score int"


def found(spark, rows, every=2, k=20):
    table = neighbours.neighbours(spark.createDataFrame([(i, v, 1) for i, v in rows], VECTORS), every, k)
    out = {}
    for r in table.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def compared(rows, every=2, k=20):
    ids, vectors = [i for i, _ in rows], np.array([v for _, v in rows], np.float32).astype(float)
    scores = (vectors[:, None, :] * vectors).sum(2)
    return {i: sorted(((j, s) for j, s in zip(ids, own, strict=True) if j != i), key=lambda x: (-x[1], x[0]))[:k]
            for i, own in zip(ids, scores, strict=True) if i % every == 0}


def test_recall_among_clusters(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "HELD", 100)  # so that lists are dealt to several tasks
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(9, 40))
    rows = [(i, ((centres[i % 9] + rng.normal(size=40)) * rng.uniform(0.5, 2)).tolist()) for i in range(3000)]
    got, true = found(spark, rows, every=10), compared(rows, every=10)
    assert got.keys() == true.keys() and all(len(x) == 20 for x in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in true[q]}) / 20 for q in true]) > 0.93
    scores = {(q, i): s for q, near in compared(rows, every=10, k=3000).items() for i, s in near}
    assert all(s == pytest.approx(scores[q, i], abs=1e-12) for q, near in got.items() for i, s in near)


def test_copies_and_ties_go_by_id(spark):
    rows = [(i, [1.0, 0.0, 0.0]) for i in range(60)] + [(100 + i, [0.5, float(i), 1.0]) for i in range(5)]
    assert found(spark, rows, every=5, k=7) == compared(rows, every=5, k=7)


def test_few_and_odd_vectors(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 7)]
    odd = [(8, None), (10, [0.0, 0.0]), (12, [float("nan"), 1.0]), (14, [1.0, None]), (16, [float("inf"), 1.0]), (18, [1.0]), (20, []), (None, [1.0, 2.0])]
    assert found(spark, rows + odd) == compared(rows)


def test_no_vectors(spark):
    assert found(spark, []) == {}
    assert found(spark, [(2, None), (4, [0.0])]) == {}
