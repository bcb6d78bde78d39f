"""The answered-question model: held-out quality and the columns it may use."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from qalake.operators import learn
from qalake.plans import graph
from qalake.sources.raw import read_conformed
from qalake.sources.raw import read_raw


def test_holdout_auc(spark, data_root):
    data = f"{data_root}/sf0.1"
    scored = graph.predict_question_answered(spark, data)
    labels = read_raw(spark, data, "posts_questions").dropDuplicates(["id"]).select(
        "id", (F.coalesce("answer_count", F.lit(0)) > 0).cast("double").alias("label"))
    held = scored.join(labels, "id").where(F.col("id") % 5 == 0)
    assert scored.count() == labels.count()
    assert scored.where((F.col("p_answered") < 0) | (F.col("p_answered") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_answered", labelCol="label").evaluate(held)
    assert auc >= 0.55


def test_features_never_use_outcomes(spark, small):
    feats = learn.question_features(read_conformed(spark, small, "posts_questions"))
    banned = {"answer_count", "accepted_answer_id", "comment_count", "score", "view_count", "favorite_count"}
    assert not banned & set(learn.NUMERIC)
    assert set(feats.columns) == {"id", "label", *learn.NUMERIC}
