"""Conformed schemas of the four source tables.

Every id, count and score is a 32-bit integer, every time a timestamp, and
``group_by_date`` the midnight (UTC) that starts the row's month. The lake adds a
``month`` date partition column, the date of ``group_by_date``.
"""

from __future__ import annotations

from pyspark.sql import types as T

INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampType()
BOOL = T.BooleanType()

# The 21 post columns shared by questions and answers, in source order.
POSTS = T.StructType([
    T.StructField("id", INT),
    T.StructField("title", STR),
    T.StructField("body", STR),
    T.StructField("accepted_answer_id", INT),
    T.StructField("answer_count", INT),
    T.StructField("comment_count", INT),
    T.StructField("community_owned_date", TS),
    T.StructField("creation_date", TS),
    T.StructField("favorite_count", INT),
    T.StructField("last_activity_date", TS),
    T.StructField("last_edit_date", TS),
    T.StructField("last_editor_display_name", STR),
    T.StructField("last_editor_user_id", INT),
    T.StructField("owner_display_name", STR),
    T.StructField("owner_user_id", INT),
    T.StructField("parent_id", INT),
    T.StructField("post_type_id", INT),
    T.StructField("score", INT),
    T.StructField("tags", STR),
    T.StructField("view_count", INT),
    T.StructField("group_by_date", TS),
])

BADGES = T.StructType([
    T.StructField("id", INT),
    T.StructField("name", STR),
    T.StructField("date", TS),
    T.StructField("user_id", INT),
    T.StructField("class", INT),
    T.StructField("tag_based", BOOL),
    T.StructField("group_by_date", TS),
])

USERS = T.StructType([
    T.StructField("id", INT),
    T.StructField("display_name", STR),
    T.StructField("about_me", STR),
    T.StructField("age", INT),
    T.StructField("creation_date", TS),
    T.StructField("last_access_date", TS),
    T.StructField("location", STR),
    T.StructField("reputation", INT),
    T.StructField("up_votes", INT),
    T.StructField("down_votes", INT),
    T.StructField("views", INT),
    T.StructField("profile_image_url", STR),
    T.StructField("website_url", STR),
    T.StructField("group_by_date", TS),
])

SCHEMAS: dict[str, T.StructType] = {
    "posts_questions": POSTS,
    "posts_answers": POSTS,
    "badges": BADGES,
    "users": USERS,
}

TABLES = ("badges", "users", "posts_questions", "posts_answers")

# The event-time column that names a row's month: creation_date, or date for badges.
TIME_COLUMN = {
    "posts_questions": "creation_date",
    "posts_answers": "creation_date",
    "badges": "date",
    "users": "creation_date",
}

MONTH = "month"


def schema_for(table: str) -> T.StructType:
    """The conformed schema of a source table; unknown names raise ValueError."""
    if table not in SCHEMAS:
        raise ValueError(f"unknown table {table!r}; expected one of {sorted(SCHEMAS)}")
    return SCHEMAS[table]


def with_month(schema: T.StructType) -> T.StructType:
    """The schema plus the ``month`` date partition column."""
    return T.StructType(list(schema.fields) + [T.StructField(MONTH, T.DateType())])
