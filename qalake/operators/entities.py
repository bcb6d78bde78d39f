"""Per-entity views: user snapshots, badge ordering and counts, answer counts,
reference checks and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalake.functions import elapsed_days
from qalake.operators.relational import number_rows


def latest_user_snapshot(users: DataFrame) -> DataFrame:
    """One row per user id: the snapshot with the latest last_access_date, ties (and
    NULL dates) to the larger reputation. A partial-then-final max_by aggregate."""
    cols = [c for c in users.columns if c != "id"]
    key = F.struct(F.col("last_access_date").isNotNull(), F.col("last_access_date"),
                   F.col("reputation").isNotNull(), F.col("reputation"))
    best = users.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct(*cols), key).alias("_r"))
    return best.select("id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def badge_order_per_user(badges: DataFrame) -> DataFrame:
    """Number each user's badges 1, 2, ... by date (NULL first), ties by smaller id.

    Repeated rows count once. Uses the distributed numbering of ``number_rows``, so a
    user holding a large share of all badges is spread over many tasks."""
    b = (badges.where(F.col("user_id").isNotNull())
         .select("user_id", "id", "name", "date").dropDuplicates(["id"]))
    numbered = number_rows(b, "user_id", [F.col("date").asc_nulls_first(), F.col("id")])
    return numbered.select("user_id", "id", "name", "date", "seq")


def top_badge_names(badges: DataFrame, k: int = 10) -> DataFrame:
    """The k names with most distinct badge ids (ties by name), with distinct users.

    The distinct counts shuffle on (name, value), so a name holding a tenth of all
    rows is spread across tasks."""
    counts = badges.groupBy("name").agg(
        F.count_distinct("id").alias("awards"), F.count_distinct("user_id").alias("users"))
    top = counts.orderBy(F.col("awards").desc(), F.col("name").asc()).limit(k)
    w = Window.orderBy(F.col("awards").desc(), F.col("name").asc())
    # The window runs over at most k rows, after the limit.
    return top.select(F.row_number().over(w).alias("rank"), "name", "awards", "users")


def badge_earners_by_name(badges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per badge name: exact distinct badge ids and a HyperLogLog++ estimate of
    distinct users (relative standard deviation ``rsd``).

    Both are aggregated apart: beside an exact distinct count, Spark would keep a sketch of
    several KB for every badge id instead of one per name."""
    awards = badges.groupBy("name").agg(F.count_distinct("id").alias("awards"))
    earners = badges.groupBy("name").agg(F.approx_count_distinct("user_id", rsd).alias("earners"))
    return (awards.unionByName(earners, allowMissingColumns=True).groupBy("name")
            .agg(F.max("awards").alias("awards"), F.max("earners").alias("earners")).orderBy("name"))


def user_badge_counts(users: DataFrame, badges: DataFrame) -> DataFrame:
    """Per distinct user id: badges and gold badges (repeated rows once) and whole days
    from the earliest sign-up to the earliest badge. Badges are aggregated per user
    before the join."""
    per_badge_user = (badges.where(F.col("user_id").isNotNull())
                      .select("user_id", "id", "class", "date").dropDuplicates(["id"]))
    counts = per_badge_user.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("badges"),
        F.count_if(F.col("class") == 1).alias("gold"),
        F.min("date").alias("first_badge"),
    )
    signups = users.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("creation_date").alias("signup"))
    joined = signups.join(counts, signups.id == counts.user_id, "left")
    return joined.select(
        "id",
        F.coalesce(F.col("badges"), F.lit(0)).alias("badges"),
        F.coalesce(F.col("gold"), F.lit(0)).alias("gold"),
        elapsed_days(F.col("signup"), F.col("first_badge")).alias("first_badge_days"),
    )


def answers_per_question(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per distinct question id: stored answer_count, distinct answers present, and
    whether they differ (a NULL stored count differs)."""
    stored = questions.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("answer_count").alias("stored"))
    present = (answers.where(F.col("parent_id").isNotNull()).groupBy("parent_id")
               .agg(F.count_distinct("id").alias("present")))
    joined = stored.join(present, stored.id == present.parent_id, "left")
    p = F.coalesce(F.col("present"), F.lit(0))
    return joined.select(
        F.col("id").alias("question_id"), "stored", p.alias("present"),
        (F.col("stored").isNull() | (F.col("stored") != p)).alias("differs"),
    )


def orphan_rows(users: DataFrame, badges: DataFrame, questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Rows whose reference points nowhere, per check: checked rows (non-NULL
    reference) and orphans. Each check is an anti join against distinct target ids."""

    def check(name: str, rows: DataFrame, ref: str, targets: DataFrame) -> DataFrame:
        # Count rows per reference value first: a value shared by many rows becomes
        # one row before the join, however skewed the references are.
        refs = rows.where(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("_ref")).agg(
            F.count(F.lit(1)).alias("_n"))
        ids = targets.select(F.col("id").alias("_tid")).where(F.col("_tid").isNotNull()).distinct()
        flagged = refs.join(ids, refs["_ref"] == ids["_tid"], "left")
        return flagged.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("checked"),
            F.coalesce(F.sum(F.when(F.col("_tid").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("orphans"),
        ).select(F.lit(name).alias("check_name"), "checked", "orphans")

    return (check("badge_user", badges, "user_id", users)
            .unionByName(check("answer_question", answers, "parent_id", questions))
            .unionByName(check("accepted_answer", questions, "accepted_answer_id", answers)))


def active_users_by_month(questions: DataFrame, answers: DataFrame, approximate: bool = False,
                          rsd: float = 0.01) -> DataFrame:
    """Per month (the date of group_by_date, NULL excluded): distinct question owners,
    answer owners and both together; exact, or HyperLogLog++ estimates."""
    posts = (questions.select("month", "owner_user_id", F.lit(True).alias("_q"))
             .unionByName(answers.select("month", "owner_user_id", F.lit(False).alias("_q")))
             .where(F.col("month").isNotNull()))
    u = F.col("owner_user_id")
    asker, answerer = F.when(F.col("_q"), u), F.when(~F.col("_q"), u)
    if approximate:
        aggs = [F.approx_count_distinct(asker, rsd), F.approx_count_distinct(answerer, rsd),
                F.approx_count_distinct(u, rsd)]
    else:
        aggs = [F.count_distinct(asker), F.count_distinct(answerer), F.count_distinct(u)]
    out = posts.groupBy("month").agg(aggs[0].alias("askers"), aggs[1].alias("answerers"),
                                     aggs[2].alias("active"))
    return out.orderBy("month")
