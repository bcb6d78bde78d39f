"""The community reports, as functions of conformed DataFrames.

Each report reads only the columns it needs, so the Parquet scan below it prunes the
large text columns (``body``, ``about_me``). Joins are equi-joins on ids and shuffle on
them; aggregates are computed before a join wherever the join would only multiply
rows (badge counts per user, first answer per question).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalake.functions import elapsed_days, elapsed_seconds, round_half_up, tenure_years, weekday
from qalake.operators.relational import earliest_first_key, first_per_key, interval, join_within

HOUR = timedelta(hours=1)


def _as_of(as_of) -> Column:
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(as_of).cast("timestamp")


# ---------------------------------------------------------------- yearly answer rate

def answer_rate_by_year(questions: DataFrame) -> DataFrame:
    """Questions per UTC year and the percentage whose stored answer count is above 0.

    Every row counts (repeats too); a NULL count is unanswered; NULL dates form the
    NULL year. Sorted by year, NULL first.
    """
    q = questions.select(F.year("creation_date").alias("Year"), "answer_count")
    out = q.groupBy("Year").agg(
        F.count(F.lit(1)).alias("Number_of_Questions"),
        F.count_if(F.col("answer_count") > 0).alias("_answered"),
    )
    return out.select(
        "Year", "Number_of_Questions",
        round_half_up(F.lit(100.0) * F.col("_answered") / F.col("Number_of_Questions"), 1)
        .alias("Percent_Questions_with_Answers"),
    ).orderBy(F.col("Year").asc_nulls_first())


# ---------------------------------------------------------------- first badges

def user_signups(users: DataFrame) -> DataFrame:
    """One row per user id with its earliest creation_date (repeated snapshots collapse)."""
    return users.groupBy("id").agg(F.min("creation_date").alias("signup"))


def first_badge_per_user(badges: DataFrame, users: DataFrame, badge_class: int | None = 1) -> DataFrame:
    """Each known user's first badge (of one class, or any class when None).

    Earliest date, NULL dates first, ties to the smaller badge id; repeated rows are
    one badge. ``days`` is whole 24-hour periods from sign-up to the award.
    Columns: user_id, class, badge_id, name, date, days.
    """
    b = badges.where(F.col("user_id").isNotNull())
    if badge_class is not None:
        b = b.where(F.col("class") == badge_class)
    b = b.select("user_id", "class", F.col("id").alias("badge_id"), "name", "date")
    firsts = first_per_key(b, ["user_id", "class"],
                           earliest_first_key(F.col("date"), F.col("badge_id")),
                           ["badge_id", "name", "date"])
    signups = user_signups(users)
    joined = firsts.join(signups, firsts.user_id == signups.id, "inner")
    return joined.select("user_id", "class", "badge_id", "name", "date",
                         elapsed_days(F.col("signup"), F.col("date")).alias("days"))


def first_gold_badge_per_user(badges: DataFrame, users: DataFrame) -> DataFrame:
    """Each user's first gold badge with whole days from sign-up."""
    return first_badge_per_user(badges, users, 1).drop("class")


def _badge_name_counts(firsts: DataFrame, keys: list[str]) -> DataFrame:
    return firsts.groupBy(*keys, "name").agg(
        F.count(F.lit(1)).alias("Num_Users"),
        round_half_up(F.avg("days"), 0).alias("Avg_Num_Days"),
    )


def first_gold_badges(badges: DataFrame, users: DataFrame, badge_class: int = 1, k: int = 10) -> DataFrame:
    """The k badge names most often earned first in a class, with users and mean days.

    Ties in the top k go to the name in byte order.
    """
    counts = _badge_name_counts(first_badge_per_user(badges, users, badge_class), [])
    return (counts.orderBy(F.col("Num_Users").desc(), F.col("name").asc()).limit(k)
            .select(F.col("name").alias("First_Gold_Badge"), "Num_Users", "Avg_Num_Days"))


def first_badges_by_class(badges: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """For every badge class, the k names most often earned first within that class."""
    counts = _badge_name_counts(first_badge_per_user(badges, users, None), ["class"])
    w = Window.partitionBy("class").orderBy(F.col("Num_Users").desc(), F.col("name").asc())
    return (counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .select("class", F.col("name").alias("First_Badge"), "Num_Users", "Avg_Num_Days")
            .orderBy("class", F.col("Num_Users").desc(), "First_Badge"))


# ---------------------------------------------------------------- fast answers

def answers_within(questions: DataFrame, answers: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """Question-answer pairs with the answer strictly before question time + window.

    No lower bound: answers dated before their question pair too. Repeated rows
    multiply. Columns: question_id, answer_id, question_date, answer_date,
    accepted_answer_id, lag_seconds.
    """
    q = questions.select(F.col("id").alias("question_id"), F.col("creation_date").alias("question_date"),
                         "accepted_answer_id")
    a = answers.select(F.col("id").alias("answer_id"), "parent_id", F.col("creation_date").alias("answer_date"))
    pairs = join_within(q, a, "question_id", "parent_id", "question_date", "answer_date", window)
    return pairs.select("question_id", "answer_id", "question_date", "answer_date", "accepted_answer_id",
                        elapsed_seconds(F.col("question_date"), F.col("answer_date")).alias("lag_seconds"))


def fast_answers_by_weekday(questions: DataFrame, answers: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """Per question weekday: pairs within the window, and those whose question names
    an accepted answer (any answer), with their share to two places."""
    pairs = answers_within(questions, answers, window)
    return fast_answer_counts(pairs.select(weekday(F.col("question_date")).alias("question_day"),
                                           "accepted_answer_id"))


def fast_answer_counts(pairs: DataFrame) -> DataFrame:
    """Aggregate (question_day, accepted_answer_id) pairs into the weekday report."""
    out = pairs.groupBy("question_day").agg(
        F.count("accepted_answer_id").alias("count_answers"),
        F.count(F.lit(1)).alias("count_questions"),
    )
    return out.select(
        "question_day", "count_answers", "count_questions",
        round_half_up(F.col("count_answers") / F.col("count_questions") * F.lit(100.0), 2)
        .alias("percent_questions"),
    ).orderBy("question_day")


def question_asked(questions: DataFrame) -> DataFrame:
    """One row per distinct question id with ``asked``, its earliest creation_date."""
    return questions.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("creation_date").alias("asked"))


def first_answer_delays(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per distinct question id: asked, its weekday, and its first answer at or after asked.

    Columns: id, asked, question_day, first_answer (NULL without one).
    """
    q = question_asked(questions)
    a = answers.select("parent_id", F.col("creation_date").alias("answer_date"))
    # Answers meet the one-row-per-id questions in an inner join, so a question with a
    # huge number of answers can be split by adaptive skew handling; the per-question
    # minimum then combines map-side before its shuffle.
    asked = q.select(F.col("id").alias("parent_id"), "asked")
    firsts = (a.join(asked, "parent_id").where(F.col("answer_date") >= F.col("asked"))
              .groupBy("parent_id").agg(F.min("answer_date").alias("first_answer")))
    joined = q.join(firsts, q.id == firsts.parent_id, "left")
    return joined.select("id", "asked", weekday(F.col("asked")).alias("question_day"), "first_answer")


def questions_answered_within(questions: DataFrame, answers: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """Per weekday of asking: distinct questions, those answered in [asked, asked + window),
    and the percentage to two places. Questions without a time form the NULL day."""
    firsts = first_answer_delays(questions, answers)
    answered = F.col("first_answer") < F.col("asked") + interval(window)
    out = firsts.groupBy("question_day").agg(
        F.count(F.lit(1)).alias("num_questions"),
        F.count_if(answered).alias("num_answered"),
    )
    return out.select(
        "question_day", "num_questions", "num_answered",
        round_half_up(F.lit(100.0) * F.col("num_answered") / F.col("num_questions"), 2).alias("percent_answered"),
    ).orderBy(F.col("question_day").asc_nulls_first())


def busiest_fast_answer_weekday(questions: DataFrame, answers: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """The weekday with the highest unrounded share answered within the window; ties
    to the smaller day."""
    daily = questions_answered_within(questions, answers, window).where(F.col("question_day").isNotNull())
    share = F.col("num_answered") / F.col("num_questions")
    return (daily.orderBy(share.desc(), F.col("question_day").asc()).limit(1)
            .select("question_day", "num_questions", "num_answered", "percent_answered"))


DELAY_BANDS = (  # (band, upper bound of the delay), in order; the rest is 'later'
    ("under_1h", timedelta(hours=1)),
    ("1h_to_1d", timedelta(days=1)),
    ("1d_to_30d", timedelta(days=30)),
)


def answer_delay_by_weekday(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per weekday of asking: distinct questions by the delay band of their first answer."""
    firsts = first_answer_delays(questions, answers)
    band = F.when(F.col("first_answer").isNull(), F.lit("none"))
    for name, bound in DELAY_BANDS:
        band = band.when(F.col("first_answer") < F.col("asked") + interval(bound), F.lit(name))
    band = band.otherwise(F.lit("later"))
    return (firsts.groupBy("question_day", band.alias("band"))
            .agg(F.count(F.lit(1)).alias("questions"))
            .orderBy(F.col("question_day").asc_nulls_first(), "band"))


def first_answer_delay_quantiles(questions: DataFrame, answers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per weekday of asking: answered questions and approximate median and 90th
    percentile of the first-answer delay in seconds (Greenwald-Khanna sketches,
    merged across tasks)."""
    firsts = first_answer_delays(questions, answers).where(F.col("first_answer").isNotNull())
    delay = ((F.unix_micros("first_answer") - F.unix_micros("asked")) / F.lit(1e6)).alias("delay")
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    out = firsts.select("question_day", delay).groupBy("question_day").agg(
        F.count(F.lit(1)).alias("answered"), q.alias("_q"))
    return out.select("question_day", "answered", F.col("_q")[0].alias("p50_seconds"),
                      F.col("_q")[1].alias("p90_seconds")).orderBy(F.col("question_day").asc_nulls_first())


# ---------------------------------------------------------------- tenure cohorts

def user_tenure(users: DataFrame, as_of=None) -> DataFrame:
    """One row per user id: first_seen, smallest reputation, number of snapshot rows,
    and user_Tenure in whole years (rounded) up to ``as_of``."""
    per_user = users.groupBy("id").agg(
        F.min("creation_date").alias("first_seen"),
        F.min("reputation").alias("reputation"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    return per_user.withColumn("user_Tenure", tenure_years(F.col("first_seen"), _as_of(as_of)))


def tenure_cohorts(users: DataFrame, badges: DataFrame, as_of=None) -> DataFrame:
    """Per tenure year: users, mean reputation and mean badge count, rounded.

    Badges are counted per user before the join (every class, repeats included); a
    user with n snapshot rows counts n times its badges, as a join of every users row
    with every badges row would.
    """
    counts = badges.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("badge_rows"))
    per_user = user_tenure(users, as_of)
    joined = per_user.join(counts, per_user.id == counts.user_id, "left")
    num_badges = F.col("snapshots") * F.coalesce(F.col("badge_rows"), F.lit(0))
    out = joined.groupBy("user_Tenure").agg(
        F.count(F.lit(1)).alias("Num_Users"),
        round_half_up(F.avg("reputation"), 0).alias("Avg_Reputation"),
        round_half_up(F.avg(num_badges), 0).alias("Avg_Num_Badges"),
    )
    return out.orderBy(F.col("user_Tenure").asc_nulls_first())


def reputation_quantiles_by_tenure(users: DataFrame, as_of=None, accuracy: int = 10_000) -> DataFrame:
    """Per tenure year: users and approximate median and 90th percentile of reputation."""
    q = F.percentile_approx("reputation", [0.5, 0.9], accuracy)
    out = user_tenure(users, as_of).groupBy("user_Tenure").agg(
        F.count(F.lit(1)).alias("users"), q.alias("_q"))
    return out.select("user_Tenure", "users", F.col("_q")[0].cast("double").alias("p50_reputation"),
                      F.col("_q")[1].cast("double").alias("p90_reputation")
                      ).orderBy(F.col("user_Tenure").asc_nulls_first())


# ---------------------------------------------------------------- tags and activity

def answer_rate_by_tag(questions: DataFrame, min_questions: int = 1) -> DataFrame:
    """Per tag: distinct questions carrying it and the percentage with a positive
    stored answer count, to one place. Tags are split from the ``|``-joined list; a
    question counts once per distinct tag. Sorted by questions, then tag."""
    q = (questions.where(F.col("id").isNotNull() & F.col("tags").isNotNull())
         .select("id", "answer_count", F.explode(F.array_distinct(F.split("tags", r"\|"))).alias("tag"))
         .where(F.col("tag") != "").dropDuplicates(["id", "tag"]))
    out = q.groupBy("tag").agg(F.count(F.lit(1)).alias("questions"),
                               F.count_if(F.col("answer_count") > 0).alias("_answered"))
    return (out.where(F.col("questions") >= min_questions)
            .select("tag", "questions",
                    round_half_up(F.lit(100.0) * F.col("_answered") / F.col("questions"), 1).alias("percent_answered"))
            .orderBy(F.col("questions").desc(), "tag"))


def monthly_activity(questions: DataFrame, answers: DataFrame, badges: DataFrame, users: DataFrame) -> DataFrame:
    """Per month (the date of the month key, NULL excluded): rows of questions, answers
    and badges, and distinct users who signed up. One aggregate per table, combined
    by a union and one more aggregate (no join)."""
    parts = [
        questions.select("month", F.lit(1).alias("questions"), F.lit(0).alias("answers"),
                         F.lit(0).alias("badges"), F.lit(None).cast("int").alias("_user")),
        answers.select("month", F.lit(0), F.lit(1), F.lit(0), F.lit(None).cast("int")),
        badges.select("month", F.lit(0), F.lit(0), F.lit(1), F.lit(None).cast("int")),
        users.select("month", F.lit(0), F.lit(0), F.lit(0), F.col("id")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.union(p)
    return (rows.where(F.col("month").isNotNull()).groupBy("month").agg(
        F.sum("questions").cast("long").alias("questions"), F.sum("answers").cast("long").alias("answers"),
        F.sum("badges").cast("long").alias("badges"), F.count_distinct("_user").alias("new_users"))
        .orderBy("month"))
