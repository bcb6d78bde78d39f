"""Tags, experts and returning users: who knows what, and who stays.

Tags are the parts of a question's ``tags`` text between ``|`` marks, compared exactly. Empty
parts are ignored and a tag counts once per question. Questions, answers and badges that
repeat count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalake.functions import round_half_up


def with_tags(questions: DataFrame, *columns: str) -> DataFrame:
    """Each question once: ``id``, its sorted different tags as an array, and ``columns``."""
    tags = F.array_sort(F.array_distinct(F.filter(F.split("tags", r"\|", -1), lambda t: t != "")))
    rows = questions.where(F.col("id").isNotNull()).select("id", "tags", *columns).dropDuplicates(["id"])
    return rows.select("id", F.coalesce(tags, F.array().cast("array<string>")).alias("tags"), *columns)


def related_tags(questions: DataFrame) -> DataFrame:
    """For every two tags that a question carries together: the questions carrying both, those
    carrying either, and their ratio as ``similarity``.

    Pairs are made within each question and added up before the shuffle, so a very common tag
    costs one row per partner tag and task."""
    tagged = with_tags(questions)
    later = F.transform("tags", lambda a, i: F.transform(F.slice("tags", i + 2, F.size("tags")),
                                                         lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))))
    pairs = (tagged.where(F.size("tags") > 1).select(F.explode(F.flatten(later)).alias("p"))
             .groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("questions_both")))
    counts = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    a, b = (counts.select(F.col("tag").alias(f"tag_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    either = F.col("n_a") + F.col("n_b") - F.col("questions_both")
    return pairs.join(a, "tag_a").join(b, "tag_b").select(
        "tag_a", "tag_b", "questions_both", either.alias("questions_either"),
        (F.col("questions_both") / either).alias("similarity"))


def tag_share_by_month(questions: DataFrame) -> DataFrame:
    """Per month and tag: the questions carrying it and their share of the month's questions in
    percent. Undated questions are left out."""
    tagged = with_tags(questions.where(F.col("month").isNotNull()), "month")
    # One row per month: bounded by the calendar.
    totals = F.broadcast(tagged.groupBy("month").agg(F.count(F.lit(1)).alias("all")))
    counts = tagged.select("month", F.explode("tags").alias("tag")).groupBy("month", "tag").agg(F.count(F.lit(1)).alias("questions"))
    return counts.join(totals, "month").select("month", "tag", "questions",
                                               (F.lit(100) * F.col("questions") / F.col("all")).alias("percent_of_month"))


def tag_experts(questions: DataFrame, answers: DataFrame, k: int = 10) -> DataFrame:
    """Per tag, the ``k`` users with most accepted answers to its questions, at least one, ties
    by smaller user id; with all their answers to these questions."""
    tagged = with_tags(questions, "accepted_answer_id").withColumnRenamed("id", "question")
    given = (answers.where(F.col("owner_user_id").isNotNull()).select("id", "parent_id", F.col("owner_user_id").alias("user_id"))
             .dropDuplicates(["id"]))
    both = given.join(tagged, F.col("parent_id") == F.col("question"))
    records = both.select(F.explode("tags").alias("tag"), "user_id", (F.col("id") == F.col("accepted_answer_id")).alias("accepted"))
    counts = records.groupBy("tag", "user_id").agg(F.count_if("accepted").alias("accepted_answers"), F.count(F.lit(1)).alias("answers"))
    rank = F.row_number().over(Window.partitionBy("tag").orderBy(F.desc("accepted_answers"), "user_id"))
    return (counts.where(F.col("accepted_answers") > 0).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("tag", "rank", "user_id", "accepted_answers", "answers"))


def route_open_questions(questions: DataFrame, answers: DataFrame, n: int = 3, k: int = 10) -> DataFrame:
    """For every question without an answer, the ``n`` users with the best record in its tags.

    Candidates are the ``k`` experts of each of its tags, but not its owner. Their score is the
    sum of their accepted answers there; ties go to the smaller user id."""
    answered = answers.select(F.col("parent_id").alias("question")).where(F.col("question").isNotNull()).distinct()
    waiting = with_tags(questions, "owner_user_id").join(answered, F.col("id") == F.col("question"), "left_anti")
    asked = waiting.select(F.col("id").alias("question_id"), "owner_user_id", F.explode("tags").alias("tag"))
    fitting = asked.join(tag_experts(questions, answers, k), "tag").where(~F.col("user_id").eqNullSafe(F.col("owner_user_id")))
    scores = fitting.groupBy("question_id", "user_id").agg(F.sum("accepted_answers").alias("score"))
    rank = F.row_number().over(Window.partitionBy("question_id").orderBy(F.desc("score"), "user_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= n).select("question_id", "rank", "user_id", "score")


def reputation_by_badge_count(users: DataFrame, badges: DataFrame) -> DataFrame:
    """Users and their mean reputation (whole numbers) by the number of badges they hold. Of
    several rows of a user the smallest reputation counts."""
    held = (badges.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("holder"))
            .agg(F.count_distinct("id").alias("badge_count")))
    known = users.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("reputation").alias("reputation"))
    return (known.join(held, F.col("id") == F.col("holder"), "left")
            .groupBy(F.coalesce("badge_count", F.lit(0)).alias("badge_count"))
            .agg(F.count(F.lit(1)).alias("num_users"), round_half_up(F.avg("reputation"), 0).alias("avg_reputation")))


def signup_cohort_retention(users: DataFrame, questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per sign-up month and number of months since: how many of its users posted then.

    Each user's posts are lined up on the user's own first month. Posts are reduced to one row
    per user and month before they meet the users. Every cohort has a row for month 0."""
    signups = (users.where(F.col("id").isNotNull() & F.col("month").isNotNull())
               .groupBy("id").agg(F.min("month").alias("signup_month")))
    active = (questions.select("owner_user_id", "month").union(answers.select("owner_user_id", "month"))
              .where(F.col("owner_user_id").isNotNull() & F.col("month").isNotNull()).distinct())
    since = F.months_between("month", "signup_month").cast("int")
    months = (active.join(signups, F.col("owner_user_id") == F.col("id")).where(F.col("month") >= F.col("signup_month"))
              .groupBy("signup_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_users")))
    cohorts = signups.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    first = cohorts.select("signup_month", F.lit(0).alias("months_since"), F.lit(0).cast("bigint").alias("active_users"))
    counts = months.unionByName(first).groupBy("signup_month", "months_since").agg(F.sum("active_users").alias("active_users"))
    # One row per month: bounded by the calendar.
    return counts.join(F.broadcast(cohorts), "signup_month").select(
        "signup_month", "months_since", "cohort_users", "active_users",
        (F.lit(100) * F.col("active_users") / F.col("cohort_users")).alias("percent_active"))


def monthly_user_sketches(questions: DataFrame, answers: DataFrame, log2_size: int = 14) -> DataFrame:
    """One small summary of the users who posted in each month: ``month`` and ``users``, a
    HyperLogLog sketch. Its standard error is about 0.8 % at the default size of 16 KB."""
    posts = questions.select("month", "owner_user_id").union(answers.select("month", "owner_user_id"))
    return (posts.where(F.col("month").isNotNull() & F.col("owner_user_id").isNotNull())
            .groupBy("month").agg(F.hll_sketch_agg("owner_user_id", log2_size).alias("users")))


def active_users_over_ranges(sketches: DataFrame) -> DataFrame:
    """Estimated users who posted in the year up to each month, and in all months up to it.

    Reads nothing but the monthly summaries, of which the calendar allows few."""
    number = F.year("month") * 12 + F.month("month")
    year, ever = (Window.orderBy("number").rangeBetween(start, 0) for start in (-11, Window.unboundedPreceding))
    merged = lambda window: F.hll_sketch_estimate(F.hll_union_agg("users").over(window))
    return sketches.withColumn("number", number).select(
        F.col("month").alias("last_month"), merged(year).alias("active_year"), merged(ever).alias("active_ever"))
