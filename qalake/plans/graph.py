"""Community jobs: authority ranks, interaction communities, and the answered model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.operators import graph, learn
from qalake.session import ensure_utc
from qalake.sources.raw import read_conformed

HOLDOUT_MODULUS = 5  # ids with id mod 5 = 0 are held out of training for evaluation


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return graph.answer_edges(read_conformed(spark, data_dir, "posts_questions"),
                              read_conformed(spark, data_dir, "posts_answers"))


def answerer_authority_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of users in the graph from askers to the users who answer them."""
    ranks = graph.pagerank(_edges(spark, data_dir))
    return ranks.select(F.col("node").alias("user_id"), "rank")


def user_interaction_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped into communities connected by answering each other's questions."""
    comps = graph.connected_components(_edges(spark, data_dir))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("user_id"), "component", "size")


def predict_question_answered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each question gets an answer, from a model trained on the
    questions outside the held-out fifth."""
    ensure_utc(spark)
    q = read_conformed(spark, data_dir, "posts_questions")
    return learn.predict_answered(q, F.col("id") % HOLDOUT_MODULUS != 0)
