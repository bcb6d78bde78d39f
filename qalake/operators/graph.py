"""Graph operators over the who-answers-whom graph, as iterative DataFrame jobs.

Edges are stored once as a table bucketed on the column that the rounds join on, so a round
shuffles the values of the vertices and the messages, never the edges. Each round's values
are written to the shared folder and replace those of the round before: a lost executor
repeats at most one round, the query plan does not grow, and no old round stays on disk.
Rounds use merge joins, because a broadcast would take all values through the driver each time.
Both algorithms run until their values settle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.session import RunFolder


def answer_edges(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs: dst owns an answer to a question owned by src,
    both owners known and different."""
    q = questions.select(F.col("id").alias("_qid"), F.col("owner_user_id").alias("src")).where(
        F.col("src").isNotNull() & F.col("_qid").isNotNull()).distinct()
    a = answers.select(F.col("parent_id").alias("_qid"), F.col("owner_user_id").alias("dst")).where(
        F.col("dst").isNotNull() & F.col("_qid").isNotNull()).distinct()
    return q.join(a, "_qid").where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank over directed, unweighted edges; nodes are the edges' endpoints.

    r(v) = (1-d)/N + d * (sum over u->v of r(u)/out(u) + dangling mass / N), ranks sum
    to 1. Rounds go on until no rank changes by more than ``tol``; the largest change shrinks
    by the damping factor each round, so they end. Columns: node, rank. Each round's result
    also yields the next round's dangling mass and the largest change, read as two numbers."""
    if not 0 <= damping < 1 or tol <= 0:
        raise ValueError("damping must be in [0, 1) and tol above 0, or the ranks never settle")
    spark = edges.sparkSession
    store = RunFolder(spark, "pagerank")
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    links = store.keep_bucketed(
        edges.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("_out")).alias("_w")), "src")
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
             .distinct().join(out_deg.withColumnRenamed("src", "node"), "node", "left")
             .select("node", F.col("_out").isNull().alias("_dangling")))
    nodes = store.keep(nodes, "nodes")
    n = nodes.count()
    ranks = store.keep(nodes.select("node", "_dangling", F.lit(1.0 / max(n, 1)).alias("rank")), "ranks")
    store.drop("nodes")
    dangling = ranks.where("_dangling").agg(F.sum("rank")).collect()[0][0] or 0.0
    delta = float("inf") if n else 0.0
    # Rounding can keep the last digits moving; a change that no longer shrinks is settled.
    while delta > max(tol, 1e-15):
        new = store.keep(_rank_round(links, ranks, (1.0 - damping) / n + damping * dangling / n, damping), "ranks")
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
                        F.sum(F.when(F.col("_dangling"), F.col("rank"))).alias("dangling")).collect()[0]
        ranks, dangling, delta = new.drop("_old"), stats["dangling"] or 0.0, stats["delta"]
    store.drop()
    return ranks.select("node", "rank")


def _rank_round(links: DataFrame, ranks: DataFrame, base: float, damping: float) -> DataFrame:
    contrib = (links.join(ranks.select(F.col("node").alias("src"), "rank").hint("merge"), "src")
               .groupBy("dst").agg(F.sum(F.col("rank") * F.col("_w")).alias("_in")))
    return (ranks.join(contrib.hint("merge"), ranks.node == contrib.dst, "left")
            .select("node", "_dangling", F.col("rank").alias("_old"),
                    (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph, labelled by their smallest node.

    Min-label propagation with pointer jumping: each round takes the smallest label
    among a node and its neighbours, then jumps to that label's own label, so labels
    halve the distance to the minimum instead of moving one hop. Rounds go on until no
    label changes; labels only fall, so they end. Columns: node, component."""
    store = RunFolder(edges.sparkSession, "components")
    both = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
            .union(edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))).distinct())
    links = store.keep_bucketed(both, "b")
    labels = store.keep(links.groupBy("b").agg(F.least("b", F.min("a")).alias("label"))
                        .select(F.col("b").alias("node"), "label"), "labels")
    while True:
        new = store.keep(_label_round(links, labels), "labels")
        labels = new.drop("_old")
        if new.where(F.col("label") != F.col("_old")).isEmpty():
            break
    store.drop()
    return labels.select("node", F.col("label").alias("component"))


def _label_round(links: DataFrame, labels: DataFrame) -> DataFrame:
    via = (links.join(labels.select(F.col("node").alias("b"), "label").hint("merge"), "b")
           .groupBy("a").agg(F.min("label").alias("_m")))
    best = (labels.join(via.hint("merge"), labels.node == via.a, "left")
            .select("node", F.least("label", F.coalesce("_m", "label")).alias("label"),
                    F.col("label").alias("_old")))
    known = labels.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
    return (best.join(known.hint("merge"), best.label == known["_n"], "left")
            .select("node", F.least("label", F.coalesce("_l", "label")).alias("label"), "_old"))
