"""Validation jobs over the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from qalake import schemas
from qalake.operators import validation
from qalake.operators.conform import sql_conformed_columns, sql_time
from qalake.session import ensure_utc
from qalake.sources.raw import read_raw


def _each_table(spark: SparkSession, data_dir: str, check) -> DataFrame:
    ensure_utc(spark)
    return reduce(DataFrame.unionByName,
                  [check(read_raw(spark, data_dir, t), t) for t in schemas.TABLES])


def parse_source_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question time texts by form, with rows whose UTC month moved."""
    ensure_utc(spark)
    return validation.parse_source_times(read_raw(spark, data_dir, "posts_questions"))


def cast_failures_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and column, values present in the raw table but NULL once conformed."""
    return _each_table(spark, data_dir, validation.cast_failures)


def repeated_rows_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: rows, distinct rows and distinct ids."""
    return _each_table(spark, data_dir, validation.repeated_rows)


def distinct_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table, the stored months and their row counts."""
    return _each_table(spark, data_dir, validation.distinct_months)


def undated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that no month folder would hold."""
    return _each_table(spark, data_dir, validation.undated_rows)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over raw views named after the tables.

def _union_tables(select: str) -> str:
    return "\nUNION ALL\n".join(select.format(t=t, c=schemas.TIME_COLUMN[t]) for t in schemas.TABLES)


DISTINCT_MONTHS_SQL = _union_tables(
    "SELECT '{t}' AS table_name, group_by_date AS month, count(*)::BIGINT AS rows FROM {t} GROUP BY 2")

REPEATED_ROWS_BY_TABLE_SQL = _union_tables(
    "SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS rows, "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows, "
    "(SELECT count(DISTINCT id) FROM {t})::BIGINT AS distinct_ids")

UNDATED_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, id::BIGINT AS id, {c} AS raw_time FROM {t} "
    f"WHERE group_by_date IS NULL OR {sql_time(c)} IS NULL"
    for t, c in ((t, schemas.TIME_COLUMN[t]) for t in schemas.TABLES))

PARSE_SOURCE_TIMES_SQL = f"""
SELECT form, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE strftime(t, '%Y-%m') <> group_by_date)::BIGINT AS moved_month
FROM (SELECT CASE WHEN creation_date IS NULL THEN 'null'
                  {" ".join(f"WHEN regexp_full_match(creation_date, '{p[1:-1]}') THEN '{f}'" for f, p in validation.TIME_FORMS)}
                  ELSE 'other' END AS form,
             {sql_time("creation_date")} AS t, group_by_date
      FROM posts_questions)
GROUP BY form ORDER BY form"""


def _failure_sql(table: str) -> str:
    parts = []
    for name, raw, expr in sql_conformed_columns(table):
        present = f'"{name}" IS NOT NULL' + (f' AND NOT isnan("{name}")' if raw == "DOUBLE" else "")
        parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
                     f'count("{name}")::BIGINT AS raw_non_null, '
                     f"count(*) FILTER (WHERE {present} AND ({expr}) IS NULL)::BIGINT AS failed FROM {table}")
    return "\nUNION ALL\n".join(parts)


CAST_FAILURES_BY_COLUMN_SQL = "\nUNION ALL\n".join(_failure_sql(t) for t in schemas.TABLES)
