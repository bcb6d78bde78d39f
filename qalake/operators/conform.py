"""Schema conformance: raw rows of any inferred typing to the fixed schemas.

``conform`` is a single projection (one ``select``), so Catalyst collapses it into the
scan's whole-stage-codegen span and prunes raw columns a later step does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake import schemas
from qalake.functions import cast_to, month_key, parse_time


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast a raw table to its conformed schema by column name and add ``month``.

    Output columns are the schema's in schema order, then ``month`` (the date of
    ``group_by_date``), then any extra input columns unchanged. An unknown table name
    or a missing schema column raises ``ValueError`` before anything runs.
    """
    schema = schemas.schema_for(table)
    types = dict(df.dtypes)
    source = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in types]
    if missing:
        raise ValueError(f"{table}: missing columns {missing}")
    names = set(schema.fieldNames())
    cols = [cast_to(F.col(f"`{f.name}`"), source[f.name], f.dataType).alias(f.name)
            for f in schema.fields]
    month = F.to_date(cols[-1]) if schema.fields[-1].name == "group_by_date" else None
    extras = [F.col(f"`{c}`") for c in df.columns if c not in names and c != schemas.MONTH]
    return df.select(*cols, month.alias(schemas.MONTH), *extras)


_INTEGRAL = ("tinyint", "smallint", "int", "bigint")


def conformed_where_equals(raw: DataFrame, table: str, column: str, value: int) -> DataFrame:
    """Conform a raw table keeping rows whose conformed integer ``column`` equals
    ``value``. When the raw column is integral the test is also applied to the raw
    value, where it is equivalent and the Parquet reader can use it (pushdown); the
    lenient cast would otherwise hide the column from the reader."""
    if dict(raw.dtypes).get(column) in _INTEGRAL:
        raw = raw.where(F.col(f"`{column}`") == F.lit(value))
    return conform(raw, table).where(F.col(f"`{column}`") == F.lit(value))


def conform_posts(df: DataFrame) -> DataFrame:
    """Questions or answers to the 21-column post schema plus ``month``."""
    return conform(df, "posts_questions")


def conform_badges(df: DataFrame) -> DataFrame:
    """Badges to the seven-column badge schema plus ``month``."""
    return conform(df, "badges")


def conform_users(df: DataFrame) -> DataFrame:
    """Users to the 14-column user schema plus ``month``."""
    return conform(df, "users")


def pick_time_column(df: DataFrame, candidates=("creation_date", "date")) -> str:
    """The first candidate present in the table: the choice is per table, not per row."""
    for c in candidates:
        if c in df.columns:
            return c
    raise ValueError(f"none of {list(candidates)} in {df.columns}")


def with_month_key(df: DataFrame, candidates=("creation_date", "date"),
                   name: str = "month_key") -> DataFrame:
    """Add the ``YYYY-MM`` of the UTC month of the table's time column."""
    col = pick_time_column(df, candidates)
    return df.withColumn(name, month_key(parse_time(F.col(col))))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same conformance, used by the tests to check the
# Spark jobs against an independent engine. Raw views are named after the tables.

def sql_time(col: str) -> str:
    """DuckDB text -> UTC timestamp with the same rules as ``cast_timestamp``."""
    return (f"(CASE WHEN {col} ~ '.*[+-][0-9]{{2}}:[0-9]{{2}}$' "
            f"THEN try_cast(left({col}, length({col}) - 6) AS TIMESTAMP) "
            f"- (CASE WHEN substr({col}, -6, 1) = '-' THEN -1 ELSE 1 END) "
            f"* (to_hours(try_cast(substr({col}, -5, 2) AS INT)) + to_minutes(try_cast(substr({col}, -2, 2) AS INT))) "
            f"ELSE try_cast(regexp_replace({col}, ' UTC$', '') AS TIMESTAMP) END)")


def _sql_int(col: str, raw_type: str) -> str:
    if raw_type == "DOUBLE":
        return (f"(CASE WHEN NOT isnan({col}) AND trunc({col}) BETWEEN -2147483648 AND 2147483647 "
                f"THEN trunc({col})::INTEGER END)")
    return f"(CASE WHEN {col} BETWEEN -2147483648 AND 2147483647 THEN {col}::INTEGER END)"


def sql_conformed_columns(table: str) -> list[tuple[str, str, str]]:
    """(column, raw DuckDB type, conformed expression) for each schema column."""
    raw_types = _RAW_TYPES[table]
    out = []
    for f in schemas.schema_for(table).fields:
        c, raw = f'"{f.name}"', raw_types.get(f.name, "VARCHAR")
        t = f.dataType.simpleString()
        if f.name == "group_by_date":
            expr = f"try_cast({c} || '-01' AS TIMESTAMP)"
        elif t == "int":
            expr = _sql_int(c, raw)
        elif t == "timestamp":
            expr = sql_time(c) if raw == "VARCHAR" else "NULL::TIMESTAMP"
        elif t == "boolean":
            expr = c if raw == "BOOLEAN" else f"(CASE lower({c}) WHEN 'true' THEN true WHEN 'false' THEN false END)"
        else:
            expr = c if raw == "VARCHAR" else f"{c}::VARCHAR"
        out.append((f.name, raw, expr))
    return out


def _sql_conformed(table: str) -> str:
    cols = [f'{expr} AS "{name}"' for name, _, expr in sql_conformed_columns(table)]
    cols.append("try_cast(group_by_date || '-01' AS DATE) AS month")
    return f"SELECT {', '.join(cols)} FROM {table}"


_POST_DOUBLES = {"accepted_answer_id", "community_owned_date", "favorite_count", "last_editor_user_id",
                 "owner_user_id", "parent_id"}
_RAW_TYPES = {
    "posts_questions": {**{c: "DOUBLE" for c in _POST_DOUBLES},
                        **{c: "BIGINT" for c in ("id", "answer_count", "comment_count", "post_type_id",
                                                 "score", "view_count")}},
    "posts_answers": {**{c: "DOUBLE" for c in _POST_DOUBLES | {"title", "answer_count", "tags", "view_count"}},
                      **{c: "BIGINT" for c in ("id", "comment_count", "post_type_id", "score", "parent_id")}},
    "badges": {"id": "BIGINT", "user_id": "BIGINT", "class": "BIGINT", "tag_based": "BOOLEAN"},
    "users": {"age": "DOUBLE", **{c: "BIGINT" for c in ("id", "reputation", "up_votes", "down_votes", "views")}},
}

# CTEs q, a, b, u: the four raw views conformed (questions, answers, badges, users).
CONFORMED_TABLES_SQL = "WITH " + ",\n".join(
    f"{alias} AS ({_sql_conformed(t)})"
    for alias, t in (("q", "posts_questions"), ("a", "posts_answers"), ("b", "badges"), ("u", "users")))
