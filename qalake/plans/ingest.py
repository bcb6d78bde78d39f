"""Lake jobs: curate months, backfill, catch up after a stop, list and check the lake.

Every job writes under a fresh run folder inside the shared checkpoint folder and
returns the written data read back from the lake.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake import schemas
from qalake.operators.conform import CONFORMED_TABLES_SQL as _C
from qalake.operators.conform import conform
from qalake.operators.loads import load_status, pending_months
from qalake.session import ensure_utc, run_dir
from qalake.sources import lake
from qalake.sources.raw import read_raw

CURATED = "curated"
EXAMPLE_MONTH = "2015-06"  # the month the single-month jobs load
BACKFILL_RANGE = ("2012-01", "2013-12")  # the range the range-backfill job reloads


# ---------------------------------------------------------------- library functions

def curate_month(raw: DataFrame, zone_root: str, table: str, month: str,
                 files: int = lake.FILES_PER_MONTH) -> None:
    """Conform one raw month (by its stored month key) and replace that month folder."""
    rows = conform(raw.where(F.col("group_by_date") == month), table)
    lake.write_month(rows, zone_root, table, month, files)


def load_into_lake(spark: SparkSession, data_dir: str, lake_root: str, table: str, month: str) -> DataFrame:
    """Curate one month of one raw table into a lasting lake; all its other months stay.
    Returns the month read back."""
    ensure_utc(spark)
    zone = f"{lake_root.rstrip('/')}/{CURATED}"
    curate_month(read_raw(spark, data_dir, table), zone, table, month)
    return lake.read_month(spark, zone, table, month)


def backfill(raw: DataFrame, zone_root: str, table: str, first: str | None = None,
             last: str | None = None, files_per_month: int | None = None,
             rows_per_file: int | None = None) -> None:
    """Load a range of months (all months, the NULL month included, when no range is
    given) in one job. Months in range are replaced; a month in range that now has no
    rows is left empty; months outside the range are untouched. Files per month follow
    the month's size unless ``files_per_month`` or ``rows_per_file`` fixes them (see
    ``lake.write_months``)."""
    spark = raw.sparkSession
    if first is None and last is None:
        lake.write_months(conform(raw, table), zone_root, table, files_per_month, rows_per_file, whole=True)
        return
    months = lake.month_range(first, last)
    rows = conform(raw.where(F.col("group_by_date").between(first, last)), table)
    # The distinct months of the range are bounded by the calendar, not by the data.
    with_rows = {r[0] for r in raw.where(F.col("group_by_date").between(first, last))
                 .select("group_by_date").distinct().collect()}
    lake.write_months(rows, zone_root, table, files_per_month, rows_per_file)
    stale = (lake.existing_months(spark, zone_root, table) & set(months)) - with_rows
    lake.empty_months(spark, zone_root, table, stale)


def build_curated_zone(spark: SparkSession, data_dir: str, zone_root: str, tables=schemas.TABLES) -> str:
    """Backfill every month of each table into a curated zone."""
    for t in tables:
        backfill(read_raw(spark, data_dir, t), zone_root, t)
    return zone_root


def rows_per_month(spark: SparkSession, data_dir: str, zone_root: str) -> DataFrame:
    """Per table and month (NULL included): raw rows against curated rows."""
    parts = []
    for t in schemas.TABLES:
        raw = read_raw(spark, data_dir, t).groupBy(F.col("group_by_date").alias("month")).agg(
            F.count(F.lit(1)).alias("raw_rows"))
        cur = lake.read_zone_table(spark, zone_root, t).groupBy(
            F.date_format(schemas.MONTH, "yyyy-MM").alias("month")).agg(F.count(F.lit(1)).alias("curated_rows"))
        j = raw.join(cur, raw.month.eqNullSafe(cur.month), "full")
        parts.append(j.select(F.lit(t).alias("table_name"), F.coalesce(raw.month, cur.month).alias("month"),
                              F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
                              F.coalesce("curated_rows", F.lit(0)).alias("curated_rows")))
    return reduce(DataFrame.unionByName, parts)


def manifest(files: DataFrame) -> DataFrame:
    """Files per (table_name, month) of a lake listing."""
    return files.groupBy("table_name", "month").agg(F.count(F.lit(1)).alias("files"))


def pick_files(files: DataFrame, zone: str, table: str) -> DataFrame:
    """The data files of one table in one zone, matched on exact folder names."""
    return files.where((F.col("zone") == zone) & (F.col("table_name") == table)
                       & F.col("file_name").endswith(".parquet"))


def coverage(files: DataFrame) -> DataFrame:
    """Months holding at least one file, per table and (table_name NULL) in total."""
    pairs = files.where(F.col("month").isNotNull()).select("table_name", "month").distinct()
    return pairs.rollup("table_name").agg(F.count(F.lit(1)).alias("months"))


def raw_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table_name, month) of every raw row, NULL months included."""
    return reduce(DataFrame.unionByName, [
        read_raw(spark, data_dir, t).select(F.lit(t).alias("table_name"), F.col("group_by_date").alias("month"))
        for t in schemas.TABLES])


def catch_up(spark: SparkSession, data_dir: str, zone_root: str, log_path: str) -> DataFrame:
    """Load every (table, month) with raw rows and no successful attempt in the log,
    record a success attempt for each, and return (table_name, month, rows) of what was
    loaded. Each table's pending months are written in one job."""
    log = spark.read.parquet(log_path)
    # Pending pairs are bounded by tables x calendar months, so they are small.
    pending = [(r.table_name, r.month) for r in pending_months(raw_months(spark, data_dir), log).collect()]
    by_table: dict[str, list[str]] = {}
    for t, m in pending:
        by_table.setdefault(t, []).append(m)
    for t, months in by_table.items():
        raw = read_raw(spark, data_dir, t).where(F.col("group_by_date").isin(months))
        lake.write_months(conform(raw, t), zone_root, t)
    if pending:
        now = datetime.now(timezone.utc)
        prior = log.groupBy("table_name", "month").agg(F.max("try_number").alias("_tries"))
        first_id = (log.agg(F.max("run_id")).collect()[0][0] or 0) + 1
        new = spark.createDataFrame(
            [(first_id + i, t, m) for i, (t, m) in enumerate(sorted(pending))],
            "run_id long, table_name string, month string")
        new = (new.join(prior, ["table_name", "month"], "left")
               .select("run_id", "table_name", "month",
                       (F.coalesce("_tries", F.lit(0)) + 1).alias("try_number"),
                       F.lit("success").alias("state"), F.lit(now).alias("started_at"),
                       F.lit(now).alias("ended_at")))
        new.select(*log.columns).write.mode("append").parquet(log_path)
    loaded = spark.createDataFrame(pending, "table_name string, month string")
    if not by_table:
        return loaded.withColumn("rows", F.lit(0).cast("long"))
    counts = reduce(DataFrame.unionByName, [
        lake.read_zone_table(spark, zone_root, t).where(
            F.col(schemas.MONTH).isin([lake.month_date(m) for m in months])).select(
            F.lit(t).alias("table_name"), F.date_format(schemas.MONTH, "yyyy-MM").alias("month"))
        for t, months in sorted(by_table.items())]).groupBy("table_name", "month").agg(
        F.count(F.lit(1)).alias("rows"))
    return loaded.join(counts, ["table_name", "month"], "left").select(
        "table_name", "month", F.coalesce("rows", F.lit(0)).alias("rows"))


# ---------------------------------------------------------------- jobs

def _zone(spark: SparkSession, name: str) -> str:
    ensure_utc(spark)
    return f"{run_dir(spark, name)}/{CURATED}"


def curate_month_job(spark: SparkSession, data_dir: str, table: str = "badges",
                     month: str = EXAMPLE_MONTH) -> DataFrame:
    """Curate one month of one table after a full backfill; only that folder changes."""
    zone = _zone(spark, "curate-month")
    build_curated_zone(spark, data_dir, zone, [table])
    curate_month(read_raw(spark, data_dir, table), zone, table, month)
    return lake.read_month(spark, zone, table, month)


def write_month_job(spark: SparkSession, data_dir: str, month: str = EXAMPLE_MONTH, files: int = 4) -> DataFrame:
    """Write one month of conformed answers as a fixed number of files and read it back."""
    zone = _zone(spark, "write-month")
    raw = read_raw(spark, data_dir, "posts_answers")
    lake.write_month(conform(raw.where(F.col("group_by_date") == month), "posts_answers"),
                     zone, "posts_answers", month, files)
    return lake.read_month(spark, zone, "posts_answers", month)


def backfill_months_job(spark: SparkSession, data_dir: str, table: str = "posts_answers",
                        first: str = BACKFILL_RANGE[0], last: str = BACKFILL_RANGE[1]) -> DataFrame:
    """Backfill a whole table, then rerun a range of months; read the range back."""
    zone = _zone(spark, "backfill")
    raw = read_raw(spark, data_dir, table)
    backfill(raw, zone, table)
    backfill(raw, zone, table, first, last)
    months = [lake.month_date(m) for m in (first, last)]
    return lake.read_zone_table(spark, zone, table).where(F.col(schemas.MONTH).between(*months))


def scan_month_job(spark: SparkSession, data_dir: str, month: str = EXAMPLE_MONTH) -> DataFrame:
    """One month of the curated badges, read with partition pruning."""
    zone = build_curated_zone(spark, data_dir, _zone(spark, "scan-month"), ["badges"])
    return lake.read_month(spark, zone, "badges", month)


def scan_all_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month of the curated users, the NULL month included."""
    zone = build_curated_zone(spark, data_dir, _zone(spark, "scan-all"), ["users"])
    return lake.read_zone_table(spark, zone, "users")


def rows_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw against curated rows per table and month after a full backfill."""
    zone = build_curated_zone(spark, data_dir, _zone(spark, "rows-per-month"))
    return rows_per_month(spark, data_dir, zone)


def ingest_all_tables_month_job(spark: SparkSession, data_dir: str, month: str = EXAMPLE_MONTH) -> DataFrame:
    """Curate one month of all four tables; rows written per table."""
    zone = _zone(spark, "ingest-all")
    parts = []
    for t in schemas.TABLES:
        curate_month(read_raw(spark, data_dir, t), zone, t, month)
        parts.append(lake.read_month(spark, zone, t, month).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(t).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def _listing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    root = run_dir(spark, name)
    ensure_utc(spark)
    build_curated_zone(spark, data_dir, f"{root}/{CURATED}")
    return lake.list_files(spark, root)


def lake_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files per table and month of the curated zone, from the listing alone."""
    return manifest(_listing(spark, data_dir, "manifest").where(F.col("zone") == CURATED))


def filter_manifest_job(spark: SparkSession, data_dir: str, table: str = "posts_questions") -> DataFrame:
    """The curated files of one table, by exact folder name."""
    return manifest(pick_files(_listing(spark, data_dir, "filter-manifest"), CURATED, table))


def lake_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months loaded per table and in total."""
    return coverage(_listing(spark, data_dir, "coverage").where(F.col("zone") == CURATED))


def load_status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table-month's load state from the task log."""
    return load_status(read_raw(spark, data_dir, "load_log"))


def catch_up_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart after a stop: load what the log does not show as loaded.

    The task log is kept as a Parquet table in the run folder, started from the
    exported log; the curated zone starts empty."""
    root = run_dir(spark, "catch-up")
    ensure_utc(spark)
    log_path = f"{root}/load_log"
    read_raw(spark, data_dir, "load_log").write.parquet(log_path)
    return catch_up(spark, data_dir, f"{root}/{CURATED}", log_path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over raw views named after the tables.

CURATE_MONTH_SQL = _C + f" SELECT * FROM b WHERE month = DATE '{EXAMPLE_MONTH}-01'"
WRITE_MONTH_SQL = _C + f" SELECT * FROM a WHERE month = DATE '{EXAMPLE_MONTH}-01'"
BACKFILL_MONTHS_SQL = _C + (f" SELECT * FROM a WHERE month BETWEEN DATE '{BACKFILL_RANGE[0]}-01'"
                            f" AND DATE '{BACKFILL_RANGE[1]}-01'")
SCAN_MONTH_SQL = CURATE_MONTH_SQL
SCAN_ALL_MONTHS_SQL = _C + " SELECT * FROM u"

ROWS_PER_MONTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, group_by_date AS month, count(*)::BIGINT AS raw_rows, "
    f"count(*)::BIGINT AS curated_rows FROM {t} GROUP BY 2" for t in schemas.TABLES)

INGEST_ALL_TABLES_MONTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows FROM {t} WHERE group_by_date = '{EXAMPLE_MONTH}'"
    for t in schemas.TABLES)

LAKE_COVERAGE_SQL = "WITH p AS (" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, group_by_date AS month FROM {t} WHERE group_by_date IS NOT NULL"
    for t in schemas.TABLES) + """)
SELECT table_name, count(*)::BIGINT AS months FROM p GROUP BY ROLLUP (table_name)"""

LOAD_STATUS_BY_MONTH_SQL = """
WITH l AS (SELECT DISTINCT * FROM load_log)
SELECT table_name, month, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE state = 'failed')::BIGINT AS failures,
       arg_max(state, (started_at, run_id)) AS latest_state,
       bool_or(state = 'success') AS loaded, max(ended_at) AS last_ended_at
FROM l GROUP BY table_name, month"""

CATCH_UP_MONTHS_SQL = "WITH r AS (" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, group_by_date AS month FROM {t} WHERE group_by_date IS NOT NULL"
    for t in schemas.TABLES) + """)
SELECT table_name, month, count(*)::BIGINT AS rows FROM r
WHERE (table_name, month) NOT IN (SELECT (table_name, month) FROM load_log WHERE state = 'success')
GROUP BY table_name, month"""
