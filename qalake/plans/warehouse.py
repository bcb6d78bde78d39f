"""Warehouse jobs: declare and materialise tables, publish and read reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake import schemas
from qalake.operators import reports
from qalake.operators.conform import CONFORMED_TABLES_SQL as _C
from qalake.plans.ingest import CURATED, EXAMPLE_MONTH, build_curated_zone
from qalake.plans import reports as report_jobs
from qalake.plans.reports import TENURE_AS_OF
from qalake.session import ensure_utc, run_dir
from qalake.sources import lake, warehouse
from qalake.sources.raw import read_conformed

REPORTS = ("Q1", "Q2", "Q3", "Q4")


def build_warehouse(spark: SparkSession, zone_root: str, database: str, tables=schemas.TABLES) -> dict[str, str]:
    """For each table: an external table over its curated folder and a managed copy
    partitioned by month. Returns table -> managed table name."""
    out = {}
    for t in tables:
        ext = f"{database}.{t}_external"
        warehouse.create_external_table(spark, ext, lake.table_dir(zone_root, t))
        out[t] = f"{database}.{t}_partitioned"
        warehouse.create_partitioned_table(spark, ext, out[t])
    return out


def compute_reports(questions: DataFrame, answers: DataFrame, users: DataFrame, badges: DataFrame,
                    as_of=TENURE_AS_OF) -> dict[str, DataFrame]:
    """The four dashboard reports by result-table name."""
    return {
        "Q1": reports.answer_rate_by_year(questions),
        "Q2": reports.first_gold_badges(badges, users),
        "Q3": reports.fast_answers_by_weekday(questions, answers),
        "Q4": reports.tenure_cohorts(users, badges, as_of),
    }


def publish_reports(spark: SparkSession, tables: dict[str, str], database: str, as_of=TENURE_AS_OF) -> DataFrame:
    """Compute the reports from warehouse tables and store each as ``<database>.Q1..Q4``,
    replacing earlier versions. Returns (report, rows) read from the stored tables."""
    t = {k: spark.table(v) for k, v in tables.items()}
    results = compute_reports(t["posts_questions"], t["posts_answers"], t["users"], t["badges"], as_of)
    for name, df in results.items():
        warehouse.publish_table(df, f"{database}.{name}")
    return reduce(DataFrame.unionByName, [
        spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report"), "rows") for name in REPORTS])


def report_values(spark: SparkSession, database: str) -> DataFrame:
    """The stored reports as one table: ``report``, ``item`` (the first column as text), ``measure``
    (the name of another column) and its ``value``."""
    parts = []
    for name in REPORTS:
        report = spark.table(f"{database}.{name}")
        item, *measures = report.columns
        first = F.col(item).cast("bigint") if report.schema[item].dataType.typeName() == "double" else F.col(item)
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        parts.append(report.select(F.lit(name).alias("report"), first.cast("string").alias("item"), F.inline(values)))
    return reduce(DataFrame.unionByName, parts)


def refresh_warehouse(spark: SparkSession, zone_root: str, database: str, changed: dict[str, list[str]],
                      as_of=TENURE_AS_OF) -> DataFrame:
    """Bring an existing warehouse up to date after some months of the lake have changed.

    ``changed`` maps tables to their changed months ('YYYY-MM'). Only these partitions are
    written; then the four reports are published again. Returns what ``publish_reports`` does."""
    for t, months in changed.items():
        external = f"{database}.{t}_external"
        spark.catalog.recoverPartitions(external)
        spark.catalog.refreshTable(external)
        rows = lake.read_zone_table(spark, zone_root, t).where(
            F.col(schemas.MONTH).isin([lake.month_date(m) for m in months]))
        warehouse.load_months_into_table(rows, f"{database}.{t}_partitioned", months)
    return publish_reports(spark, {t: f"{database}.{t}_partitioned" for t in schemas.TABLES}, database, as_of)


# ---------------------------------------------------------------- jobs

def _setup(spark: SparkSession, data_dir: str, name: str, tables=schemas.TABLES) -> tuple[str, str]:
    ensure_utc(spark)
    root = run_dir(spark, name)
    zone = build_curated_zone(spark, data_dir, f"{root}/{CURATED}", tables)
    return zone, warehouse.create_database(spark, f"{root}/warehouse")


def create_external_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """An external catalog table over the curated badges, all months visible."""
    zone, db = _setup(spark, data_dir, "external", ["badges"])
    return warehouse.create_external_table(spark, f"{db}.badges_external", lake.table_dir(zone, "badges"))


def create_partitioned_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A managed month-partitioned copy of the users table, created twice: the second
    run replaces the first."""
    zone, db = _setup(spark, data_dir, "partitioned", ["users"])
    ext = f"{db}.users_external"
    warehouse.create_external_table(spark, ext, lake.table_dir(zone, "users"))
    warehouse.create_partitioned_table(spark, ext, f"{db}.users")
    return warehouse.create_partitioned_table(spark, ext, f"{db}.users")


def scan_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The managed badges table read by its catalog name."""
    zone, db = _setup(spark, data_dir, "scan-table", ["badges"])
    names = build_warehouse(spark, zone, db, ["badges"])
    return warehouse.scan_table(spark, names["badges"])


def load_month_into_table_job(spark: SparkSession, data_dir: str, month: str = EXAMPLE_MONTH) -> DataFrame:
    """Reload one month of the questions warehouse table from the curated zone."""
    zone, db = _setup(spark, data_dir, "load-month", ["posts_questions"])
    names = build_warehouse(spark, zone, db, ["posts_questions"])
    rows = lake.read_month(spark, zone, "posts_questions", month)
    return warehouse.load_month_into_table(spark, rows, names["posts_questions"], month)


def build_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """External and partitioned tables for all four tables, with their row and month counts."""
    zone, db = _setup(spark, data_dir, "warehouse")
    names = build_warehouse(spark, zone, db)
    parts = []
    for t in schemas.TABLES:
        ext = spark.table(f"{db}.{t}_external").select(F.lit(True).alias("_ext"), schemas.MONTH)
        part = spark.table(names[t]).select(F.lit(False).alias("_ext"), schemas.MONTH)
        m = F.when(~F.col("_ext"), F.col(schemas.MONTH))
        null_month = F.when(~F.col("_ext"), F.col(schemas.MONTH).isNull().cast("long"))
        counts = ext.unionByName(part).agg(
            F.count_if("_ext").alias("external_rows"),
            F.count_if(~F.col("_ext")).alias("partitioned_rows"),
            (F.count_distinct(m) + F.coalesce(F.max(null_month), F.lit(0))).alias("months"))
        parts.append(counts.select(F.lit(t).alias("table_name"), "external_rows", "partitioned_rows", "months"))
    return reduce(DataFrame.unionByName, parts)


def publish_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and publish the four reports as tables Q1 to Q4."""
    zone, db = _setup(spark, data_dir, "publish-reports")
    names = build_warehouse(spark, zone, db)
    return publish_reports(spark, names, db)


def publish_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly answer-rate report published twice with the default (overwrite) mode."""
    ensure_utc(spark)
    db = warehouse.create_database(spark, f"{run_dir(spark, 'publish')}/warehouse")
    report = reports.answer_rate_by_year(read_conformed(spark, data_dir, "posts_questions"))
    warehouse.publish_table(report, f"{db}.answer_rate_by_year")
    return warehouse.publish_table(report, f"{db}.answer_rate_by_year")


def reports_from_lake_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly answer-rate report read straight from curated lake files."""
    ensure_utc(spark)
    zone = build_curated_zone(spark, data_dir, f"{run_dir(spark, 'lake-report')}/{CURATED}", ["posts_questions"])
    return reports.answer_rate_by_year(lake.read_zone_table(spark, zone, "posts_questions"))


SQL_OVER_VIEWS_QUERY = " UNION ALL ".join(
    f"SELECT '{t}' AS view_name, count(*) AS rows FROM {t}" for t in schemas.TABLES)


def sql_over_views_job(spark: SparkSession, data_dir: str, query: str = SQL_OVER_VIEWS_QUERY) -> DataFrame:
    """The four conformed tables as views named after them, queried with SQL."""
    ensure_utc(spark)
    views = {t: read_conformed(spark, data_dir, t) for t in schemas.TABLES}
    return warehouse.sql_over_views(spark, views, query)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over raw views named after the tables.

CREATE_EXTERNAL_TABLE_SQL = _C + " SELECT * FROM b"
CREATE_PARTITIONED_TABLE_SQL = _C + " SELECT * FROM u"
SCAN_TABLE_SQL = CREATE_EXTERNAL_TABLE_SQL
LOAD_MONTH_INTO_TABLE_SQL = _C + f" SELECT * FROM q WHERE month = DATE '{EXAMPLE_MONTH}-01'"
SQL_OVER_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS view_name, count(*)::BIGINT AS rows FROM {t}" for t in schemas.TABLES)
BUILD_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS external_rows, count(*)::BIGINT AS partitioned_rows, "
    f"count(DISTINCT group_by_date)::BIGINT + max((group_by_date IS NULL)::INT)::BIGINT AS months FROM {t}"
    for t in schemas.TABLES)

PUBLISH_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*)::BIGINT AS rows FROM ({sql})"
    for name, sql in (("Q1", report_jobs.ANSWER_RATE_BY_YEAR_SQL), ("Q2", report_jobs.FIRST_GOLD_BADGES_SQL),
                      ("Q3", report_jobs.FAST_ANSWERS_BY_WEEKDAY_SQL), ("Q4", report_jobs.TENURE_COHORTS_SQL)))
