"""Catalog tables over the lake: partitions, replacement, publishing."""

from pyspark.sql import functions as F

from qalake import schemas
from qalake.plans import ingest
from qalake.plans import warehouse as wh
from qalake.session import run_dir
from qalake.sources import lake, warehouse
from tests.conftest import rows_of


def _warehouse(spark, small, tables):
    root = run_dir(spark, "test")
    zone = ingest.build_curated_zone(spark, small, f"{root}/curated", tables)
    db = warehouse.create_database(spark, f"{root}/warehouse")
    return zone, db, wh.build_warehouse(spark, zone, db, tables)


def test_month_reload_replaces_only_that_partition(spark, small):
    zone, db, names = _warehouse(spark, small, ["posts_questions"])
    table = names["posts_questions"]
    per_month = {r.month: r.n for r in spark.table(table).groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
    month = next(m for m, n in sorted(per_month.items(), key=str) if m is not None and n > 1)
    key = month.strftime("%Y-%m")
    rows = lake.read_month(spark, zone, "posts_questions", key).limit(1)
    warehouse.load_month_into_table(spark, rows, table, key)
    after = {r.month: r.n for r in spark.table(table).groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert after[month] == 1
    assert {m: n for m, n in after.items() if m != month} == {m: n for m, n in per_month.items() if m != month}


def test_external_table_sees_every_month(spark, small):
    zone, db, names = _warehouse(spark, small, ["badges"])
    external = spark.table(f"{db}.badges_external")
    assert rows_of(external) == rows_of(lake.read_zone_table(spark, zone, "badges"))
    assert rows_of(spark.table(names["badges"])) == rows_of(external)


def test_partitioned_table_replaced_not_doubled(spark, small):
    zone, db, names = _warehouse(spark, small, ["users"])
    once = spark.table(names["users"]).count()
    warehouse.create_partitioned_table(spark, f"{db}.users_external", names["users"])
    assert spark.table(names["users"]).count() == once


def test_refresh_writes_only_changed_months(spark, small):
    zone, db, names = _warehouse(spark, small, schemas.TABLES)

    def files():
        rows = spark.table(names["badges"]).select("month", F.input_file_name().alias("f")).distinct().collect()
        return {m: {r.f for r in rows if r.month == m} for m in {r.month for r in rows}}

    before = files()
    smaller, emptied = sorted(m for m in before if m is not None)[-2:]
    key = smaller.strftime("%Y-%m")
    rows = lake.read_month(spark, zone, "badges", key)
    # The month is overwritten, so the row to keep is read first.
    lake.write_month(spark.createDataFrame(rows.take(1), rows.schema), zone, "badges", key)
    lake.empty_months(spark, zone, "badges", [emptied.strftime("%Y-%m")])
    reports = wh.refresh_warehouse(spark, zone, db, {"badges": [key, emptied.strftime("%Y-%m")]})
    assert {r.report for r in reports.collect()} == {"Q1", "Q2", "Q3", "Q4"}
    after = files()
    assert emptied not in after and after[smaller] != before[smaller]
    assert spark.table(names["badges"]).where(F.col("month") == smaller).count() == 1
    assert {m: f for m, f in after.items() if m != smaller} == {m: f for m, f in before.items() if m not in (smaller, emptied)}


def test_publish_in_another_format(spark):
    db = warehouse.create_database(spark, f"{run_dir(spark, 'test')}/warehouse")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    assert rows_of(warehouse.publish_table(df, f"{db}.t", fmt="json")) == [(1, "a")]


def test_publish_default_overwrites(spark, small):
    db = warehouse.create_database(spark, f"{run_dir(spark, 'test')}/warehouse")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    warehouse.publish_table(df, f"{db}.t")
    assert warehouse.publish_table(df, f"{db}.t").count() == 1
    assert warehouse.publish_table(df, f"{db}.t", mode="append").count() == 2


def test_months_in_files_of_their_own_are_written_where_they_are_read(spark, tmp_path):
    rows = spark.range(30).select(F.col("id").cast("int"), F.lit(lake.month_date("2020-05")).alias("month"))
    rows = rows.to(schemas.with_month(schemas.schema_for("badges")))
    lake.write_month(rows, f"{tmp_path}/zone", "badges", "2020-05", files=3)
    lake.write_months(lake.read_zone_table(spark, f"{tmp_path}/zone", "badges"), f"{tmp_path}/next", "badges", whole=True, sorted_out=True)
    db = warehouse.create_database(spark, f"{tmp_path}/warehouse")
    warehouse.create_external_table(spark, f"{db}.badges_external", lake.table_dir(f"{tmp_path}/next", "badges"))
    copy = warehouse.create_partitioned_table(spark, f"{db}.badges_external", f"{db}.badges")
    assert rows_of(copy) == rows_of(rows)
    assert len(copy.inputFiles()) == 3
