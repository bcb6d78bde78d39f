"""Table-level jobs: conformance, month keys, slices, samples, unions and joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake import schemas
from qalake.operators.conform import CONFORMED_TABLES_SQL as _C
from qalake.operators.conform import conform, conformed_where_equals, with_month_key as add_month_key
from qalake.operators.relational import outer_join
from qalake.session import ensure_utc
from qalake.sources.raw import read_conformed, read_raw

PREVIEW_MONTH = "2015-06"  # the month inspected by the preview and month-filter jobs


def conform_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions and answers cast to the 21-column post schema, with month."""
    ensure_utc(spark)
    return read_conformed(spark, data_dir, "posts_questions").unionByName(
        read_conformed(spark, data_dir, "posts_answers"))


def conform_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Badges cast to the seven-column badge schema, with month."""
    ensure_utc(spark)
    return read_conformed(spark, data_dir, "badges")


def conform_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users cast to the 14-column user schema, with month."""
    ensure_utc(spark)
    return read_conformed(spark, data_dir, "users")


def conform_table(spark: SparkSession, data_dir: str, table: str = "badges") -> DataFrame:
    """Any of the four tables conformed by name; unknown names raise ValueError."""
    ensure_utc(spark)
    schemas.schema_for(table)
    return conform(read_raw(spark, data_dir, table), table)


def with_month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month keys derived from each table's own time column (creation_date, else date)."""
    ensure_utc(spark)
    parts = []
    for table in ("posts_questions", "badges"):
        raw = read_raw(spark, data_dir, table)
        parts.append(add_month_key(raw).select(F.lit(table).alias("table_name"), "id", "month_key"))
    return reduce(DataFrame.unionByName, parts)


def filter_month(spark: SparkSession, data_dir: str, month: str = PREVIEW_MONTH) -> DataFrame:
    """One month of raw questions with all their columns, by the stored month key; the filter
    reaches the scan."""
    return read_raw(spark, data_dir, "posts_questions").where(F.col("group_by_date") == month)


def preview_month(spark: SparkSession, data_dir: str, month: str = PREVIEW_MONTH, n: int = 5) -> DataFrame:
    """The n rows with the smallest id in one raw month, with the table's column count."""
    raw = read_raw(spark, data_dir, "posts_questions")
    n_columns = len(raw.columns)
    rows = raw.where(F.col("group_by_date") == month).orderBy("id").limit(n)
    return rows.select("id", "title", "creation_date", F.lit(n_columns).alias("n_columns"))


def sample_questions(spark: SparkSession, data_dir: str, rate: float = 0.01, seed: int = 7) -> DataFrame:
    """A Bernoulli sample of raw questions: each row kept with probability ``rate``."""
    raw = read_raw(spark, data_dir, "posts_questions")
    return raw.select("id", "creation_date", "answer_count").sample(
        withReplacement=False, fraction=rate, seed=seed)


def union_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed questions and answers appended by column name, duplicates kept."""
    return conform_posts(spark, data_dir)


def gold_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed gold (class 1) badges; the class test reaches the Parquet scan."""
    ensure_utc(spark)
    return conformed_where_equals(read_raw(spark, data_dir, "badges"), "badges", "class", 1)


def badges_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each badge attached to every row of its user; unknown and NULL users drop out."""
    ensure_utc(spark)
    b = read_conformed(spark, data_dir, "badges")
    u = read_conformed(spark, data_dir, "users")
    j = b.join(u, b.user_id == u.id, "inner")
    return j.select(b.id.alias("badge_id"), b.name, b["class"], b.date, u.id.alias("user_id"),
                    u.creation_date, u.reputation)


def users_with_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user row paired with its badges, users without badges kept once."""
    ensure_utc(spark)
    u = read_conformed(spark, data_dir, "users").select(
        F.col("id").alias("user_id"), "reputation", "creation_date")
    b = read_conformed(spark, data_dir, "badges").select(
        F.col("id").alias("badge_id"), F.col("user_id").alias("_badge_user"), "name", "class")
    j = outer_join(u, b, "user_id", "_badge_user", "left")
    return j.select("user_id", "reputation", "creation_date", "badge_id", "name", "class")


def questions_answers_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions paired with answers, unmatched rows of both sides kept."""
    ensure_utc(spark)
    q = read_conformed(spark, data_dir, "posts_questions").select(
        F.col("id").alias("question_id"), F.col("creation_date").alias("question_date"), "accepted_answer_id")
    a = read_conformed(spark, data_dir, "posts_answers").select(
        F.col("id").alias("answer_id"), "parent_id", F.col("creation_date").alias("answer_date"))
    j = outer_join(q, a, "question_id", "parent_id", "full")
    return j.select("question_id", "question_date", "accepted_answer_id", "answer_id", "parent_id", "answer_date")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over raw views named after the tables.

CONFORM_POSTS_SQL = _C + " SELECT * FROM q UNION ALL SELECT * FROM a"
UNION_MONTHS_SQL = CONFORM_POSTS_SQL
CONFORM_BADGES_SQL = _C + " SELECT * FROM b"
CONFORM_TABLE_SQL = CONFORM_BADGES_SQL
CONFORM_USERS_SQL = _C + " SELECT * FROM u"
GOLD_BADGES_SQL = _C + " SELECT * FROM b WHERE class = 1"

WITH_MONTH_KEY_SQL = _C + """
SELECT 'posts_questions' AS table_name, q.id::BIGINT AS id, strftime(q.creation_date, '%Y-%m') AS month_key FROM q
UNION ALL
SELECT 'badges', b.id::BIGINT, strftime(b.date, '%Y-%m') FROM b"""

FILTER_MONTH_SQL = f"SELECT * FROM posts_questions WHERE group_by_date = '{PREVIEW_MONTH}'"

PREVIEW_MONTH_SQL = f"""
SELECT id, title, creation_date, 21 AS n_columns FROM posts_questions
WHERE group_by_date = '{PREVIEW_MONTH}' ORDER BY id LIMIT 5"""

BADGES_WITH_USERS_SQL = _C + """
SELECT b.id AS badge_id, b.name, b.class, b.date, u.id AS user_id, u.creation_date, u.reputation
FROM b JOIN u ON b.user_id = u.id"""

USERS_WITH_BADGES_SQL = _C + """
SELECT u.id AS user_id, u.reputation, u.creation_date, b.id AS badge_id, b.name, b.class
FROM u LEFT JOIN b ON u.id = b.user_id"""

QUESTIONS_ANSWERS_FULL_JOIN_SQL = _C + """
SELECT q.id AS question_id, q.creation_date AS question_date, q.accepted_answer_id,
       a.id AS answer_id, a.parent_id, a.creation_date AS answer_date
FROM q FULL OUTER JOIN a ON q.id = a.parent_id"""
