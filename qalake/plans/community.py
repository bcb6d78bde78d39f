"""Jobs on tags, experts and returning users over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qalake.operators import community
from qalake.operators.conform import CONFORMED_TABLES_SQL as _C
from qalake.session import ensure_utc, run_dir
from qalake.sources.raw import read_conformed


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [read_conformed(spark, data_dir, n) for n in names]


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many questions carry each two tags together, and how closely the tags are related."""
    return community.related_tags(*_tables(spark, data_dir, "posts_questions"))


def tag_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tag's share of every month's questions."""
    return community.tag_share_by_month(*_tables(spark, data_dir, "posts_questions"))


def tag_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag, the ten users whose answers were accepted most often."""
    return community.tag_experts(*_tables(spark, data_dir, "posts_questions", "posts_answers"))


def route_open_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who could answer each question that has no answer yet."""
    return community.route_open_questions(*_tables(spark, data_dir, "posts_questions", "posts_answers"))


def reputation_by_badge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reputation of users by the number of badges they hold."""
    return community.reputation_by_badge_count(*_tables(spark, data_dir, "users", "badges"))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each sign-up month's users who post in each later month."""
    return community.signup_cohort_retention(*_tables(spark, data_dir, "users", "posts_questions", "posts_answers"))


def approx_active_users_over_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one summary of posting users per month, then estimate ranges from these alone."""
    path = f"{run_dir(spark, 'active-users')}/monthly_users"
    community.monthly_user_sketches(*_tables(spark, data_dir, "posts_questions", "posts_answers")).write.parquet(path)
    return community.active_users_over_ranges(spark.read.parquet(path))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over raw views named after the tables.

_TAGS = _C + """
, qs AS (SELECT DISTINCT id, tags, month, accepted_answer_id, owner_user_id FROM q WHERE id IS NOT NULL)
, t AS (SELECT DISTINCT id, month, accepted_answer_id, owner_user_id, unnest(string_split(tags, '|')) AS tag FROM qs)
, qt AS (SELECT * FROM t WHERE tag <> '')"""

RELATED_TAGS_SQL = _TAGS + """
, c AS (SELECT tag, count(*) AS n FROM qt GROUP BY tag)
, p AS (SELECT x.tag AS tag_a, y.tag AS tag_b, count(*) AS n FROM qt x JOIN qt y ON x.id = y.id AND x.tag < y.tag GROUP BY 1, 2)
SELECT tag_a, tag_b, p.n::BIGINT AS questions_both, (a.n + b.n - p.n)::BIGINT AS questions_either,
       p.n::DOUBLE / (a.n + b.n - p.n) AS similarity
FROM p JOIN c a ON a.tag = tag_a JOIN c b ON b.tag = tag_b"""

TAG_SHARE_BY_MONTH_SQL = _TAGS + """
, m AS (SELECT month, count(*) AS n FROM qs WHERE month IS NOT NULL GROUP BY month)
SELECT month, tag, count(*)::BIGINT AS questions, 100.0::DOUBLE * count(*) / any_value(n) AS percent_of_month
FROM qt JOIN m USING (month) GROUP BY month, tag"""

_EXPERTS = _TAGS + """
, g AS (SELECT DISTINCT id, parent_id, owner_user_id FROM a WHERE owner_user_id IS NOT NULL)
, r AS (SELECT tag, g.owner_user_id AS user_id, count(*) FILTER (WHERE g.id = accepted_answer_id) AS accepted, count(*) AS answers
        FROM g JOIN qt ON g.parent_id = qt.id GROUP BY 1, 2)
, e AS (SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY accepted DESC, user_id)::INT AS rank, user_id,
               accepted::BIGINT AS accepted_answers, answers::BIGINT AS answers FROM r WHERE accepted > 0 QUALIFY rank <= 10)"""

TAG_EXPERTS_SQL = _EXPERTS + " SELECT * FROM e"

ROUTE_OPEN_QUESTIONS_SQL = _EXPERTS + """
, s AS (SELECT qt.id AS question_id, user_id, sum(accepted_answers)::BIGINT AS score FROM qt JOIN e USING (tag)
        WHERE user_id IS DISTINCT FROM owner_user_id AND qt.id NOT IN (SELECT parent_id FROM a WHERE parent_id IS NOT NULL)
        GROUP BY 1, 2)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, user_id)::INT AS rank, user_id, score
FROM s QUALIFY rank <= 3"""

REPUTATION_BY_BADGE_COUNT_SQL = _C + """
, k AS (SELECT id, min(reputation) AS reputation FROM u WHERE id IS NOT NULL GROUP BY id)
, h AS (SELECT user_id, count(DISTINCT id) AS n FROM b GROUP BY user_id)
SELECT coalesce(n, 0)::BIGINT AS badge_count, count(*)::BIGINT AS num_users, round(avg(reputation))::DOUBLE AS avg_reputation
FROM k LEFT JOIN h ON k.id = h.user_id GROUP BY 1"""

SIGNUP_COHORT_RETENTION_SQL = _C + """
, s AS (SELECT id, min(month) AS signup_month FROM u WHERE month IS NOT NULL AND id IS NOT NULL GROUP BY id)
, c AS (SELECT signup_month, count(*) AS n FROM s GROUP BY 1)
, p AS (SELECT owner_user_id AS id, month FROM q UNION SELECT owner_user_id, month FROM a)
, r AS (SELECT signup_month, date_diff('month', signup_month, month) AS since, count(*) AS active
        FROM s JOIN p USING (id) WHERE month >= signup_month GROUP BY 1, 2
        UNION ALL SELECT signup_month, 0, 0 FROM c)
SELECT signup_month, since::INT AS months_since, any_value(n)::BIGINT AS cohort_users, sum(active)::BIGINT AS active_users,
       100.0::DOUBLE * sum(active) / any_value(n) AS percent_active
FROM r JOIN c USING (signup_month) GROUP BY 1, 2"""

#: Exact counts, which the estimates may miss by 5 % and one user.
ACTIVE_USERS_OVER_RANGES_SQL = _C + """
, p AS (SELECT month, owner_user_id AS id FROM q UNION SELECT month, owner_user_id FROM a)
, k AS (SELECT * FROM p WHERE month IS NOT NULL AND id IS NOT NULL)
SELECT m.month AS last_month, count(DISTINCT k.id) FILTER (WHERE k.month > m.month - INTERVAL 12 MONTH)::BIGINT AS active_year,
       count(DISTINCT k.id)::BIGINT AS active_ever
FROM (SELECT DISTINCT month FROM k) m JOIN k ON k.month <= m.month GROUP BY 1"""
