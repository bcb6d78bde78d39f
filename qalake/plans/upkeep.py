"""Keep a lake in order: clean copies, changed months, small files, erased users.

Months are named by their first day; None is the month of undated rows. There are at most as many
months as the calendar has, so lists of them may come to the Spark driver; rows never do.
"""

from __future__ import annotations

import math
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake import schemas
from qalake.operators import changes
from qalake.operators.conform import CONFORMED_TABLES_SQL as _C
from qalake.plans.ingest import CURATED, build_curated_zone
from qalake.plans.warehouse import build_warehouse
from qalake.session import ensure_utc, run_dir
from qalake.sources import lake, warehouse
from qalake.sources.large_csv import read_large_csv
from qalake.sources.exports import csv_columns, record_month
from qalake.sources.missing import require_missing
from qalake.sources.raw import read_conformed
from qalake.operators.conform import conform


def _key(month: date | None) -> str | None:
    return month and month.strftime("%Y-%m")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _named(table: str, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), "*")


# ---------------------------------------------------------------- clean tables

def read_clean(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A clean table that ``build_clean_tables`` wrote, with ``month``."""
    return _read_sorted_out(spark, root, table).where(F.col("reason").isNull()).drop("reason")


def read_rejected(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows that it set aside, with ``reason``."""
    return _read_sorted_out(spark, root, table).where(F.col("reason").isNotNull())


def _read_sorted_out(spark: SparkSession, root: str, table: str) -> DataFrame:
    schema = schemas.with_month(schemas.schema_for(table)).add("reason", "string")
    try:
        return spark.read.schema(schema).parquet(lake.table_dir(root, table))
    except AnalysisException as problem:  # the table had no rows
        require_missing(problem)
        return spark.createDataFrame([], schema)


def build_clean_tables(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write clean copies of conformed tables: one row per id, references intact.

    Every other row is either a repeat of one that was kept, or is set aside with a reason. Both
    are written in one pass, to ``<root>/<table>/reason=<reason>/month=<month>``; clean rows have
    no reason. Returns per table its rows, and how many were repeats, set aside and clean."""
    counts = []
    for name, rows in tables.items():
        target = tables[changes.REFERENCES[name][1]] if name in changes.REFERENCES else None
        sorted_out = changes.with_reason(changes.one_per_id(rows, name), name, target)
        (sorted_out.hint("rebalance", "reason", schemas.MONTH).write.mode("overwrite")
         .partitionBy("reason", schemas.MONTH).parquet(lake.table_dir(root, name)))
        written = _read_sorted_out(rows.sparkSession, root, name).agg(
            F.count_if(F.col("reason").isNotNull()).alias("quarantined"), F.count_if(F.col("reason").isNull()).alias("clean_rows"))
        read = rows.agg(F.count(F.lit(1)).alias("input_rows"))
        repeats = F.col("input_rows") - F.col("quarantined") - F.col("clean_rows")
        counts.append(_named(name, read.join(written).select("input_rows", repeats.alias("repeats"), "quarantined", "clean_rows")))
    return _union(counts)


# ---------------------------------------------------------------- changed months

def reload_changed_months(spark: SparkSession, delivery: dict[str, DataFrame], zone_root: str) -> DataFrame:
    """Bring a curated zone in line with a new full delivery of conformed tables.

    Only months whose rows differ are written; the files of all others stay. Returns them with
    their rows before and after."""
    found = []
    for table, rows in delivery.items():
        try:
            before = lake.read_zone_table(spark, zone_root, table)
        except AnalysisException as problem:
            require_missing(problem)
            before = rows.limit(0)
        changed = changes.changed_months(before, rows, table).collect()
        if changed:
            lake.write_months(rows.where(lake.in_months([r.month for r in changed])), zone_root, table)
        lake.empty_months(spark, zone_root, table, [_key(r.month) for r in changed if not r.rows_after])
        found += [(table, *r) for r in changed]
    return spark.createDataFrame(found, "table_name string, month date, rows_before bigint, rows_after bigint")


# ---------------------------------------------------------------- small files

def compact_month_files(spark: SparkSession, zone_root: str, target_bytes: int = 1 << 30) -> DataFrame:
    """Merge the small files of each month into as few as ``target_bytes`` allows.

    A month is rewritten only if that leaves fewer files. Sizes come from the listing. Returns
    per table and month its rows, and its files before and after."""
    def files() -> DataFrame:
        return lake.list_files(spark, zone_root).groupBy("table_name", "month").agg(
            F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))

    before = files().collect()
    needed = {(r.table_name, r.month): max(1, math.ceil(r.bytes / target_bytes)) for r in before}
    tables = sorted({r.table_name for r in before})
    for table in tables:
        merged = {r.month: needed[table, r.month] for r in before if r.table_name == table and needed[table, r.month] < r.files}
        if merged:
            lake.compact_months(spark, zone_root, table, merged)
    was = spark.createDataFrame([(r.table_name, r.month, r.files) for r in before], "table_name string, month date, files_before bigint")
    now = files().select(F.col("table_name").alias("t"), F.col("month").alias("m"), F.col("files").alias("files_after"))
    rows = _union([_named(t, lake.read_zone_table(spark, zone_root, t).groupBy("month").agg(F.count(F.lit(1)).alias("rows")))
                   for t in tables] or [spark.createDataFrame([], "table_name string, month date, rows bigint")])
    rows = rows.withColumnsRenamed({"table_name": "rt", "month": "rm"})
    return (was.join(now, (F.col("table_name") == F.col("t")) & F.col("month").eqNullSafe(F.col("m")))
            .join(rows, (F.col("table_name") == F.col("rt")) & F.col("month").eqNullSafe(F.col("rm")), "left")
            .select("table_name", "month", F.coalesce("rows", F.lit(0)).alias("rows"), "files_before", "files_after"))


# ---------------------------------------------------------------- erased users

def erase_users(spark: SparkSession, ids: DataFrame, zone_root: str, database: str) -> DataFrame:
    """Remove users, given as a column ``id``, from a curated zone and its warehouse.

    Their users and badges rows go; posts stay without their ids and names. Only months that
    hold them are rewritten, first in the zone, then in the warehouse. Returns these months with
    the rows deleted, altered and remaining."""
    found = []
    for table in schemas.TABLES:
        marked = changes.without_users(lake.read_zone_table(spark, zone_root, table), table, ids)
        touched = marked.groupBy("month").agg(F.count_if("deleted").alias("deleted"), F.count_if("altered").alias("altered"),
                                              F.count_if(~F.col("deleted")).alias("remaining"))
        touched = touched.where("deleted + altered > 0").collect()
        if not touched:
            continue
        months = [r.month for r in touched]
        left = marked.where(lake.in_months(months) & ~F.col("deleted")).drop("deleted", "altered")
        lake.write_months(left, zone_root, table)
        lake.empty_months(spark, zone_root, table, [_key(r.month) for r in touched if not r.remaining])
        rows = lake.read_zone_table(spark, zone_root, table).where(lake.in_months(months))
        warehouse.load_months_into_table(rows, f"{database}.{table}_partitioned", [_key(m) for m in months])
        found += [(table, *r) for r in touched]
    return spark.createDataFrame(found, "table_name string, month date, deleted bigint, altered bigint, remaining bigint")


# ---------------------------------------------------------------- one large file

def load_single_file(spark: SparkSession, path: str, zone_root: str, table: str) -> DataFrame:
    """Load a whole table from one large headed CSV file into a curated zone, and read it back.

    Many tasks share the file (see ``sources.large_csv``). The month is that of the record's UTC
    time; records without a usable time have none."""
    records = read_large_csv(spark, path, csv_columns(table))
    rows = conform(records.withColumn("group_by_date", record_month(records, table)), table)
    lake.write_months(rows, zone_root, table, whole=True)
    return lake.read_zone_table(spark, zone_root, table)


# ---------------------------------------------------------------- jobs

def build_clean_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean copies of the four raw tables; per table what was dropped, set aside and kept."""
    ensure_utc(spark)
    return build_clean_tables({t: read_conformed(spark, data_dir, t) for t in schemas.TABLES}, f"{run_dir(spark, 'clean')}/clean")


def store_table_in_format_job(spark: SparkSession, data_dir: str, fmt: str = "orc") -> DataFrame:
    """The month-partitioned questions table of the warehouse, stored in another format."""
    ensure_utc(spark)
    root = run_dir(spark, "store-format")
    zone = build_curated_zone(spark, data_dir, f"{root}/{CURATED}", ["posts_questions"])
    database = warehouse.create_database(spark, f"{root}/warehouse")
    source = build_warehouse(spark, zone, database, ["posts_questions"])["posts_questions"]
    return warehouse.replace_table(warehouse.scan_table(spark, source), f"{database}.posts_questions_{fmt}", fmt)


def erase_users_job(spark: SparkSession, data_dir: str, min_age: int = 18) -> DataFrame:
    """Erase all users who are younger than ``min_age`` from a new zone and warehouse."""
    ensure_utc(spark)
    root = run_dir(spark, "erase")
    zone = build_curated_zone(spark, data_dir, f"{root}/{CURATED}")
    database = warehouse.create_database(spark, f"{root}/warehouse")
    build_warehouse(spark, zone, database)
    # The ids are read from the raw table: the job rewrites the zone.
    young = read_conformed(spark, data_dir, "users").where(F.col("age") < min_age).select("id")
    return erase_users(spark, young, zone, database)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over raw views named after the tables.

BUILD_CLEAN_TABLES_SQL = _C + """
SELECT table_name, n::BIGINT AS input_rows, (n - k)::BIGINT AS repeats, bad::BIGINT AS quarantined, (k - bad)::BIGINT AS clean_rows
FROM (SELECT 'users' AS table_name, count(*) AS n, count(DISTINCT id) AS k, 0 AS bad FROM u
      UNION ALL SELECT 'posts_questions', count(*), count(DISTINCT id), 0 FROM q
      UNION ALL SELECT 'badges', count(*), count(DISTINCT id), count(DISTINCT id) FILTER
                (WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM u WHERE id IS NOT NULL)) FROM b
      UNION ALL SELECT 'posts_answers', count(*), count(DISTINCT id), count(DISTINCT id) FILTER
                (WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM q WHERE id IS NOT NULL)) FROM a)"""

STORE_TABLE_IN_FORMAT_SQL = _C + " SELECT * FROM q"

ERASE_USERS_SQL = _C + """
, y AS (SELECT DISTINCT id FROM u WHERE age < 18)
, r AS (SELECT 'users' AS table_name, month, id IN (FROM y) AS gone, false AS changed FROM u
        UNION ALL SELECT 'badges', month, coalesce(user_id IN (FROM y), false), false FROM b
        UNION ALL SELECT 'posts_questions', month, false,
                  coalesce(owner_user_id IN (FROM y), false) OR coalesce(last_editor_user_id IN (FROM y), false) FROM q
        UNION ALL SELECT 'posts_answers', month, false,
                  coalesce(owner_user_id IN (FROM y), false) OR coalesce(last_editor_user_id IN (FROM y), false) FROM a)
SELECT table_name, month, count(*) FILTER (WHERE gone)::BIGINT AS deleted, count(*) FILTER (WHERE changed)::BIGINT AS altered,
       count(*) FILTER (WHERE NOT gone)::BIGINT AS remaining
FROM r GROUP BY 1, 2 HAVING bool_or(gone OR changed)"""
