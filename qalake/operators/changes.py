"""What differs between two deliveries of a table, and what must go from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalake import schemas
from qalake.operators.entities import latest_user_snapshot

#: Text and id columns of posts that tell who wrote or edited them.
POST_USERS = {"owner_user_id": "owner_display_name", "last_editor_user_id": "last_editor_display_name"}
#: References that a clean table keeps: column, table that it points to.
REFERENCES = {"badges": ("user_id", "users"), "posts_answers": ("parent_id", "posts_questions")}


def month_checksums(rows: DataFrame, table: str) -> DataFrame:
    """Per month of a conformed table: ``rows`` and two sums over hashes of whole rows.

    The sums do not depend on the order of rows but notice a changed value, a lost row and an
    extra copy. Which values are NULL is hashed too, as hashing skips them."""
    columns = [F.col(f"`{c}`") for c in schemas.schema_for(table).fieldNames()]
    empty = reduce(Column.__add__, [c.isNull().cast("int") * F.lit(1 << i) for i, c in enumerate(columns)])
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), empty, *columns).cast("decimal(28,0)"))
    return rows.groupBy(schemas.MONTH).agg(F.count(F.lit(1)).alias("rows"), total(1).alias("first"), total(2).alias("second"))


def changed_months(before: DataFrame, after: DataFrame, table: str) -> DataFrame:
    """Months whose rows differ between two versions of a conformed table, with the rows that
    each version has: ``month``, ``rows_before``, ``rows_after``. NULL is a month like others."""
    old, new = (month_checksums(rows, table) for rows in (before, after))
    same = old["first"].eqNullSafe(new["first"]) & old["second"].eqNullSafe(new["second"]) & old["rows"].eqNullSafe(new["rows"])
    return old.join(new, old["month"].eqNullSafe(new["month"]), "full").where(~same).select(
        F.coalesce(old["month"], new["month"]).alias("month"),
        F.coalesce(old["rows"], F.lit(0)).alias("rows_before"), F.coalesce(new["rows"], F.lit(0)).alias("rows_after"))


def one_per_id(rows: DataFrame, table: str) -> DataFrame:
    """One row per id: the latest snapshot of a user, any of the equal rows elsewhere. Rows
    without an id stay."""
    best = latest_user_snapshot(rows) if table == "users" else rows.where(F.col("id").isNotNull()).dropDuplicates(["id"])
    return best.select(rows.columns).unionByName(rows.where(F.col("id").isNull()))


def with_reason(rows: DataFrame, table: str, target: DataFrame | None) -> DataFrame:
    """Add ``reason``: why a row can't be in a clean table, or NULL if it can. ``target`` is the
    table that ``REFERENCES`` names for this one."""
    reason = F.when(F.col("id").isNull(), "no id")
    if target is None:
        return rows.withColumn("reason", reason)
    column, other = REFERENCES[table]
    known = target.select(F.col("id").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    reason = (reason.when(F.col(column).isNull(), f"no {column}")
              .when(F.col("_known").isNull(), f"{column} not in {other}"))
    return rows.join(known, F.col(column) == F.col("_known"), "left").withColumn("reason", reason).drop("_known")


def without_users(rows: DataFrame, table: str, ids: DataFrame) -> DataFrame:
    """Mark what must change so that nothing of the users in ``ids`` (column ``id``) is left.

    Adds ``deleted`` for rows of users and badges that go, and ``altered`` for posts, whose
    references to these users and the names beside them become NULL."""
    gone = ids.select(F.col("id").alias("_gone")).where(F.col("_gone").isNotNull()).distinct()
    if table in ("users", "badges"):
        column = "id" if table == "users" else "user_id"
        marked = rows.join(gone, F.col(column) == F.col("_gone"), "left")
        return marked.withColumns({"deleted": F.col("_gone").isNotNull(), "altered": F.lit(False)}).drop("_gone")
    altered = F.lit(False)
    for i, (column, name) in enumerate(POST_USERS.items()):
        found = F.col(f"_gone{i}").isNotNull()
        altered = altered | found
        rows = rows.join(gone.withColumnRenamed("_gone", f"_gone{i}"), F.col(column) == F.col(f"_gone{i}"), "left")
        rows = rows.withColumns({c: F.when(~found, F.col(c)) for c in (column, name)})
    return rows.withColumns({"deleted": F.lit(False), "altered": altered}).drop("_gone0", "_gone1")
