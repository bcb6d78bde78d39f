"""A model of whether a question gets answered, from the question's own fields.

Features come only from what is known when the question is asked: when it was
asked (the strongest signal: older questions have had longer to collect answers),
text lengths, tag count, code blocks, a question mark in the title, and whether the
owner is known. The answer count and anything
recorded later (comments, score, views, activity and edit times) are never used.
Training and scoring are Spark ML stages, distributed over partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = ["age_years", "title_len", "body_len", "n_tags", "has_code", "asks", "hour", "no_owner"]


def question_features(questions: DataFrame) -> DataFrame:
    """One row per distinct question id with the label and raw model inputs.

    Rows that repeat an id are copies; they go after the texts have become numbers, so that no
    text is shuffled."""
    q = questions.where(F.col("id").isNotNull())
    ts = F.col("creation_date")
    return q.select(
        "id",
        (F.coalesce(F.col("answer_count"), F.lit(0)) > 0).cast("double").alias("label"),
        F.log1p(F.length(F.coalesce("title", F.lit("")))).alias("title_len"),
        F.log1p(F.length(F.coalesce("body", F.lit("")))).alias("body_len"),
        F.size(F.split(F.coalesce("tags", F.lit("")), r"\|")).cast("double").alias("n_tags"),
        F.coalesce(F.col("body").contains("<code>").cast("double"), F.lit(0.0)).alias("has_code"),
        F.coalesce(F.col("title").endswith("?").cast("double"), F.lit(0.0)).alias("asks"),
        # Years since 2008-07-01 00:00 UTC (epoch second 1214870400), the start of the data.
        F.coalesce((F.unix_seconds(ts) - F.lit(1_214_870_400)) / F.lit(365.25 * 86_400), F.lit(0.0))
        .alias("age_years"),
        F.coalesce(F.hour(ts), F.lit(0)).cast("double").alias("hour"),
        F.col("owner_user_id").isNull().cast("double").alias("no_owner"),
    ).dropDuplicates(["id"])


def answered_model() -> Pipeline:
    """Standardised numeric fields into a lightly regularised logistic regression."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=NUMERIC, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100),
    ])


def predict_answered(questions: DataFrame, is_training) -> DataFrame:
    """Fit on the questions where ``is_training`` holds and score every question.

    Columns: id, p_answered (the model's probability of an answer)."""
    feats = question_features(questions)
    model = answered_model().fit(feats.where(is_training))
    scored = model.transform(feats)
    return scored.select("id", vector_to_array("probability")[1].alias("p_answered"))
