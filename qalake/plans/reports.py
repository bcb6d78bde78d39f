"""Report jobs over the raw tables: read, conform, compute.

Conforming is a projection over the scan, so each report still reads only the raw
columns it needs from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qalake.operators import entities, reports
from qalake.operators.conform import CONFORMED_TABLES_SQL as _C
from qalake.session import ensure_utc
from qalake.operators.conform import conformed_where_equals
from qalake.sources.raw import read_conformed, read_raw

TENURE_AS_OF = "2022-04-01 00:00:00"  # the fixed clock used for the published tenure reports


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [read_conformed(spark, data_dir, n) for n in names]


def answer_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per year and the share with a positive stored answer count."""
    (q,) = _tables(spark, data_dir, "posts_questions")
    return reports.answer_rate_by_year(q)


def first_gold_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten gold badges most often earned first, with users and mean days."""
    (u,) = _tables(spark, data_dir, "users")
    gold = conformed_where_equals(read_raw(spark, data_dir, "badges"), "badges", "class", 1)
    return reports.first_gold_badges(gold, u)


def first_badges_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per badge class, the ten badges most often earned first in that class."""
    b, u = _tables(spark, data_dir, "badges", "users")
    return reports.first_badges_by_class(b, u)


def first_gold_badge_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first gold badge with whole days from sign-up."""
    (u,) = _tables(spark, data_dir, "users")
    gold = conformed_where_equals(read_raw(spark, data_dir, "badges"), "badges", "class", 1)
    return reports.first_gold_badge_per_user(gold, u)


def fast_answers_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question weekday: answer pairs within an hour and the accepted share."""
    q, a = _tables(spark, data_dir, "posts_questions", "posts_answers")
    return reports.fast_answers_by_weekday(q, a)


def answers_within_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question paired with its answers dated less than an hour after it."""
    q, a = _tables(spark, data_dir, "posts_questions", "posts_answers")
    return reports.answers_within(q, a).drop("accepted_answer_id")


def questions_answered_within_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekday, the share of distinct questions answered within the first hour."""
    q, a = _tables(spark, data_dir, "posts_questions", "posts_answers")
    return reports.questions_answered_within(q, a)


def busiest_fast_answer_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday with the largest share of questions answered within an hour."""
    q, a = _tables(spark, data_dir, "posts_questions", "posts_answers")
    return reports.busiest_fast_answer_weekday(q, a)


def answer_delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question weekday, questions by the delay band of their first answer."""
    q, a = _tables(spark, data_dir, "posts_questions", "posts_answers")
    return reports.answer_delay_by_weekday(q, a)


def approx_first_answer_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question weekday, approximate median and 90th percentile of first-answer delay."""
    q, a = _tables(spark, data_dir, "posts_questions", "posts_answers")
    return reports.first_answer_delay_quantiles(q, a)


def tenure_cohorts(spark: SparkSession, data_dir: str, as_of: str = TENURE_AS_OF) -> DataFrame:
    """Per year of membership: users, mean reputation and mean badge count."""
    u, b = _tables(spark, data_dir, "users", "badges")
    return reports.tenure_cohorts(u, b, as_of)


def approx_reputation_quantiles_by_tenure(spark: SparkSession, data_dir: str,
                                          as_of: str = TENURE_AS_OF) -> DataFrame:
    """Per tenure year, approximate median and 90th percentile of reputation."""
    (u,) = _tables(spark, data_dir, "users")
    return reports.reputation_quantiles_by_tenure(u, as_of)


def latest_user_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user: its latest snapshot."""
    (u,) = _tables(spark, data_dir, "users")
    return entities.latest_user_snapshot(u)


def badge_order_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's badges numbered by award time."""
    (b,) = _tables(spark, data_dir, "badges")
    return entities.badge_order_per_user(b)


def top_badge_names(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most awarded badge names."""
    (b,) = _tables(spark, data_dir, "badges")
    return entities.top_badge_names(b, k)


def approx_badge_earners_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per badge name: exact awards and approximate distinct earners."""
    (b,) = _tables(spark, data_dir, "badges")
    return entities.badge_earners_by_name(b)


def user_badge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: badges, gold badges and days from sign-up to the first badge."""
    u, b = _tables(spark, data_dir, "users", "badges")
    return entities.user_badge_counts(u, b)


def answers_per_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's stored answer count against the answers present."""
    q, a = _tables(spark, data_dir, "posts_questions", "posts_answers")
    return entities.answers_per_question(q, a)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose references point nowhere, per reference."""
    u, b, q, a = _tables(spark, data_dir, "users", "badges", "posts_questions", "posts_answers")
    return entities.orphan_rows(u, b, q, a)


def approx_active_users_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct askers, answerers and active users per month."""
    q, a = _tables(spark, data_dir, "posts_questions", "posts_answers")
    return entities.active_users_by_month(q, a, approximate=True)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each report returns, over raw views named
# after the tables. The tests run it against the same tables and compare.

def _r(expr: str, places: int) -> str:
    """Half-away-from-zero rounding of a double on its shortest decimal text."""
    return f"round(({expr})::VARCHAR::DECIMAL(38,20), {places})::DOUBLE"


def _days(start: str, end: str) -> str:
    return f"trunc((epoch_us({end}) - epoch_us({start})) / 86400000000.0)::BIGINT"


ANSWER_RATE_BY_YEAR_SQL = _C + f"""
SELECT year(creation_date)::INT AS Year, count(*)::BIGINT AS Number_of_Questions,
       {_r("100.0::DOUBLE * count(*) FILTER (WHERE answer_count > 0) / count(*)", 1)} AS Percent_Questions_with_Answers
FROM q GROUP BY 1 ORDER BY 1 NULLS FIRST"""

_FIRST_BADGES_SQL = _C + f"""
, s AS (SELECT id, min(creation_date) AS signup FROM u GROUP BY id)
, g AS (SELECT DISTINCT b.id AS badge_id, b.user_id, b.class, b.name, b.date FROM b
        WHERE b.user_id IN (SELECT id FROM s))
, f AS (SELECT *, row_number() OVER (PARTITION BY user_id, class ORDER BY date ASC NULLS FIRST, badge_id) AS rn FROM g)
, d AS (SELECT f.user_id, f.class, f.badge_id, f.name, f.date, {_days("s.signup", "f.date")} AS days
        FROM f JOIN s ON f.user_id = s.id WHERE rn = 1)
, n AS (SELECT class, name, count(*)::BIGINT AS Num_Users, {_r("avg(days)", 0)} AS Avg_Num_Days FROM d GROUP BY class, name)
"""

FIRST_GOLD_BADGES_SQL = _FIRST_BADGES_SQL + """
SELECT name AS First_Gold_Badge, Num_Users, Avg_Num_Days FROM n WHERE class = 1
ORDER BY Num_Users DESC, name LIMIT 10"""

FIRST_BADGES_BY_CLASS_SQL = _FIRST_BADGES_SQL + """
SELECT class, name AS First_Badge, Num_Users, Avg_Num_Days FROM (
  SELECT *, row_number() OVER (PARTITION BY class ORDER BY Num_Users DESC, name) AS r FROM n) WHERE r <= 10
ORDER BY class, Num_Users DESC, name"""

FIRST_GOLD_BADGE_PER_USER_SQL = _FIRST_BADGES_SQL + """
SELECT user_id, badge_id, name, date, days FROM d WHERE class = 1 ORDER BY user_id"""

_PAIRS_SQL = _C + """
, p AS (SELECT q.id AS question_id, a.id AS answer_id, q.creation_date AS question_date,
               a.creation_date AS answer_date, q.accepted_answer_id
        FROM q JOIN a ON a.parent_id = q.id AND a.creation_date < q.creation_date + INTERVAL 1 HOUR)
"""

FAST_ANSWERS_BY_WEEKDAY_SQL = _PAIRS_SQL + f"""
SELECT (dayofweek(question_date) + 1)::INT AS question_day, count(accepted_answer_id)::BIGINT AS count_answers,
       count(*)::BIGINT AS count_questions,
       {_r("count(accepted_answer_id)::DOUBLE / count(*) * 100.0::DOUBLE", 2)} AS percent_questions
FROM p GROUP BY 1 ORDER BY 1"""

ANSWERS_WITHIN_HOUR_SQL = _PAIRS_SQL + """
SELECT question_id, answer_id, question_date, answer_date,
       trunc((epoch_us(answer_date) - epoch_us(question_date)) / 1000000.0)::BIGINT AS lag_seconds FROM p"""

_FIRST_ANSWER_SQL = _C + """
, qa AS (SELECT id, min(creation_date) AS asked FROM q WHERE id IS NOT NULL GROUP BY id)
, fa AS (SELECT qa.id, qa.asked, (dayofweek(qa.asked) + 1)::INT AS question_day,
                (SELECT min(a.creation_date) FROM a WHERE a.parent_id = qa.id AND a.creation_date >= qa.asked) AS first_answer
         FROM qa)
"""

QUESTIONS_ANSWERED_WITHIN_HOUR_SQL = _FIRST_ANSWER_SQL + f"""
, w AS (SELECT question_day, count(*)::BIGINT AS num_questions,
               count(*) FILTER (WHERE first_answer < asked + INTERVAL 1 HOUR)::BIGINT AS num_answered
        FROM fa GROUP BY 1)
SELECT question_day, num_questions, num_answered,
       {_r("100.0::DOUBLE * num_answered / num_questions", 2)} AS percent_answered
FROM w ORDER BY 1 NULLS FIRST"""

BUSIEST_FAST_ANSWER_WEEKDAY_SQL = _FIRST_ANSWER_SQL + f"""
, w AS (SELECT question_day, count(*)::BIGINT AS num_questions,
               count(*) FILTER (WHERE first_answer < asked + INTERVAL 1 HOUR)::BIGINT AS num_answered
        FROM fa WHERE question_day IS NOT NULL GROUP BY 1)
SELECT question_day, num_questions, num_answered,
       {_r("100.0::DOUBLE * num_answered / num_questions", 2)} AS percent_answered
FROM w ORDER BY num_answered::DOUBLE / num_questions DESC, question_day LIMIT 1"""

ANSWER_DELAY_BY_WEEKDAY_SQL = _FIRST_ANSWER_SQL + """
SELECT question_day, CASE WHEN first_answer IS NULL THEN 'none'
                          WHEN first_answer < asked + INTERVAL 1 HOUR THEN 'under_1h'
                          WHEN first_answer < asked + INTERVAL 1 DAY THEN '1h_to_1d'
                          WHEN first_answer < asked + INTERVAL 30 DAY THEN '1d_to_30d'
                          ELSE 'later' END AS band,
       count(*)::BIGINT AS questions
FROM fa GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2"""

_TENURE_SQL = _C + f"""
, pu AS (SELECT id, min(creation_date) AS fs, min(reputation) AS rep, count(*) AS n FROM u GROUP BY id)
, bc AS (SELECT user_id, count(*) AS c FROM b WHERE user_id IS NOT NULL GROUP BY user_id)
, t AS (SELECT {_r(_days("fs", "TIMESTAMP '2022-04-01 00:00:00'") + " / 365.0::DOUBLE", 0)} AS ten, rep,
               n * coalesce(c, 0) AS nb
        FROM pu LEFT JOIN bc ON pu.id = bc.user_id)
"""

TENURE_COHORTS_SQL = _TENURE_SQL + f"""
SELECT ten AS user_Tenure, count(*)::BIGINT AS Num_Users, {_r("avg(rep)", 0)} AS Avg_Reputation,
       {_r("avg(nb)", 0)} AS Avg_Num_Badges
FROM t GROUP BY ten ORDER BY ten NULLS FIRST"""

LATEST_USER_SNAPSHOT_SQL = _C + """
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_access_date DESC NULLS LAST,
                               reputation DESC NULLS LAST) AS r FROM u WHERE id IS NOT NULL)
WHERE r = 1"""

BADGE_ORDER_PER_USER_SQL = _C + """
SELECT user_id, id, name, date,
       row_number() OVER (PARTITION BY user_id ORDER BY date ASC NULLS FIRST, id)::INT AS seq
FROM (SELECT DISTINCT user_id, id, name, date FROM b WHERE user_id IS NOT NULL)"""

TOP_BADGE_NAMES_SQL = _C + """
SELECT row_number() OVER (ORDER BY awards DESC, name)::INT AS rank, name, awards, users FROM (
  SELECT name, count(DISTINCT id)::BIGINT AS awards, count(DISTINCT user_id)::BIGINT AS users
  FROM b GROUP BY name ORDER BY awards DESC, name LIMIT 10)"""

USER_BADGE_COUNTS_SQL = _C + f"""
, s AS (SELECT id, min(creation_date) AS signup FROM u WHERE id IS NOT NULL GROUP BY id)
, d AS (SELECT DISTINCT user_id, id, class, date FROM b WHERE user_id IS NOT NULL)
, c AS (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE class = 1) AS g, min(date) AS fb FROM d GROUP BY user_id)
SELECT s.id, coalesce(n, 0)::BIGINT AS badges, coalesce(g, 0)::BIGINT AS gold,
       {_days("signup", "fb")} AS first_badge_days
FROM s LEFT JOIN c ON s.id = c.user_id"""

ANSWERS_PER_QUESTION_SQL = _C + """
, s AS (SELECT id, max(answer_count) AS stored FROM q WHERE id IS NOT NULL GROUP BY id)
, p AS (SELECT parent_id, count(DISTINCT id) AS present FROM a WHERE parent_id IS NOT NULL GROUP BY parent_id)
SELECT s.id AS question_id, stored, coalesce(present, 0)::BIGINT AS present,
       (stored IS NULL OR stored <> coalesce(present, 0)) AS differs
FROM s LEFT JOIN p ON s.id = p.parent_id"""

ORPHAN_ROWS_SQL = _C + """
SELECT 'badge_user' AS check_name, count(*)::BIGINT AS checked,
       count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM u WHERE id IS NOT NULL))::BIGINT AS orphans
FROM b WHERE user_id IS NOT NULL
UNION ALL
SELECT 'answer_question', count(*)::BIGINT,
       count(*) FILTER (WHERE parent_id NOT IN (SELECT id FROM q WHERE id IS NOT NULL))::BIGINT
FROM a WHERE parent_id IS NOT NULL
UNION ALL
SELECT 'accepted_answer', count(*)::BIGINT,
       count(*) FILTER (WHERE accepted_answer_id NOT IN (SELECT id FROM a WHERE id IS NOT NULL))::BIGINT
FROM q WHERE accepted_answer_id IS NOT NULL"""


def answer_rate_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: questions and the share with a positive stored answer count."""
    (q,) = _tables(spark, data_dir, "posts_questions")
    return reports.answer_rate_by_tag(q)


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: questions, answers, badges and new users."""
    q, a, b, u = _tables(spark, data_dir, "posts_questions", "posts_answers", "badges", "users")
    return reports.monthly_activity(q, a, b, u)


ANSWER_RATE_BY_TAG_SQL = _C + f"""
, t AS (SELECT DISTINCT id, answer_count, unnest(string_split(tags, '|')) AS tag FROM q
        WHERE id IS NOT NULL AND tags IS NOT NULL)
SELECT tag, count(*)::BIGINT AS questions,
       {_r("100.0::DOUBLE * count(*) FILTER (WHERE answer_count > 0) / count(*)", 1)} AS percent_answered
FROM (SELECT id, tag, max(answer_count) AS answer_count FROM t WHERE tag <> '' GROUP BY id, tag)
GROUP BY tag ORDER BY questions DESC, tag"""

MONTHLY_ACTIVITY_SQL = _C + """
, m AS (SELECT month, 1 AS qn, 0 AS an, 0 AS bn, NULL::INT AS uid FROM q
        UNION ALL SELECT month, 0, 1, 0, NULL FROM a
        UNION ALL SELECT month, 0, 0, 1, NULL FROM b
        UNION ALL SELECT month, 0, 0, 0, id FROM u)
SELECT month, sum(qn)::BIGINT AS questions, sum(an)::BIGINT AS answers, sum(bn)::BIGINT AS badges,
       count(DISTINCT uid)::BIGINT AS new_users
FROM m WHERE month IS NOT NULL GROUP BY month ORDER BY month"""
