"""Graph operators against plain-Python versions on made-up graphs."""

import numpy as np
from pyspark.sql import functions as F

from qalake import schemas
from qalake.operators import graph


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src int, dst int")


def _pagerank(pairs, d=0.85, tol=1e-10):
    nodes = sorted({x for p in pairs for x in p})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in pairs:
        out[idx[s]] += 1
    r = np.full(n, 1.0 / n)
    while True:
        c = np.zeros(n)
        for s, t in pairs:
            c[idx[t]] += r[idx[s]] / out[idx[s]]
        new = (1 - d) / n + d * (c + r[out == 0].sum() / n)
        if np.abs(new - r).max() <= tol:
            return dict(zip(nodes, new))
        r = new


def test_pagerank_matches_power_iteration(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 4), (6, 4), (4, 7), (8, 9)]
    got = {r.node: r.rank for r in graph.pagerank(_edges(spark, pairs)).collect()}
    expected = _pagerank(pairs)
    assert got.keys() == expected.keys()
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_are_smallest_reachable_node(spark):
    pairs = [(5, 4), (4, 3), (3, 2), (2, 9), (10, 11), (12, 11), (20, 21), (21, 22), (22, 20)]
    got = {r.node: r.component for r in graph.connected_components(_edges(spark, pairs)).collect()}
    assert got == {5: 2, 4: 2, 3: 2, 2: 2, 9: 2, 10: 10, 11: 10, 12: 10, 20: 20, 21: 20, 22: 20}


def test_edges_skip_self_and_unknown_owners(spark):
    q = spark.createDataFrame([(1, 7), (2, 8), (3, None)], "id int, owner_user_id int")
    a = spark.createDataFrame([(1, 8), (1, 8), (1, 7), (2, 7), (3, 9)], "parent_id int, owner_user_id int")
    assert schemas.MONTH == "month"
    got = sorted(map(tuple, graph.answer_edges(q, a).collect()))
    assert got == [(7, 8), (8, 7)]


def test_rounds_take_no_values_through_the_driver(spark):
    links = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0)], "src int, dst int, _w double")
    ranks = spark.createDataFrame([(i, i == 3, 1 / 3) for i in (1, 2, 3)], "node int, _dangling boolean, rank double")
    labels = ranks.select("node", F.col("node").alias("label"))
    for found in (graph._rank_round(links, ranks, 0.1, 0.85), graph._label_round(links.toDF("a", "b", "_w"), labels)):
        assert len(found.collect()) == 3
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
