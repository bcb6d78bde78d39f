"""Lake invariants: month rewrites, backfill reruns, catch-up, listing."""

import os
import uuid

from pyspark.sql import functions as F

from qalake.operators import reports
from qalake.operators.conform import conform
from qalake.plans import ingest
from qalake.plans import warehouse as wh
from qalake.session import run_dir
from qalake.sources import lake
from qalake.sources import warehouse
from qalake.sources.raw import read_conformed
from qalake.sources.raw import read_raw
from tests.conftest import rows_of


def _files(folder):
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _snapshot(zone, table):
    root = f"{zone}/{table}"
    return {d: _files(f"{root}/{d}") for d in os.listdir(root) if d.startswith("month=")}


def test_curate_month_touches_only_its_folder(spark, small):
    zone = f"{run_dir(spark, 'test')}/curated"
    raw = read_raw(spark, small, "badges")
    ingest.backfill(raw, zone, "badges")
    before = _snapshot(zone, "badges")
    ingest.curate_month(raw, zone, "badges", "2015-06")
    after = _snapshot(zone, "badges")
    changed = {k for k in before if before[k] != after.get(k)}
    assert changed == {"month=2015-06-01"}
    assert len(after["month=2015-06-01"]) == min(4, raw.where(F.col("group_by_date") == "2015-06").count())


def test_backfill_rerun_is_stable_and_empties_months(spark, small):
    zone = f"{run_dir(spark, 'test')}/curated"
    raw = read_raw(spark, small, "posts_answers")
    ingest.backfill(raw, zone, "posts_answers")
    first = sorted(map(tuple, lake.read_zone_table(spark, zone, "posts_answers").collect()), key=str)
    ingest.backfill(raw, zone, "posts_answers", "2012-01", "2013-12")
    again = sorted(map(tuple, lake.read_zone_table(spark, zone, "posts_answers").collect()), key=str)
    assert first == again
    month = raw.where(F.col("group_by_date").between("2012-01", "2013-12")).select("group_by_date").first()[0]
    emptied = raw.where(F.col("group_by_date") != month)
    ingest.backfill(emptied, zone, "posts_answers", month, month)
    assert lake.read_month(spark, zone, "posts_answers", month).count() == 0
    assert lake.read_zone_table(spark, zone, "posts_answers").count() == len(first) - raw.where(
        F.col("group_by_date") == month).count()


def test_scan_month_prunes_partitions(spark, small):
    zone = ingest.build_curated_zone(spark, small, f"{run_dir(spark, 'test')}/curated", ["badges"])
    plan = lake.read_month(spark, zone, "badges", "2015-06")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2015-06-01" in plan


def test_catch_up_then_nothing_pending(spark, small):
    root = run_dir(spark, "test")
    log_path = f"{root}/log"
    read_raw(spark, small, "load_log").write.parquet(log_path)
    first = ingest.catch_up(spark, small, f"{root}/curated", log_path).collect()
    assert first and all(r.rows > 0 for r in first)
    second = ingest.catch_up(spark, small, f"{root}/curated", log_path).collect()
    assert second == []


def test_listing_reads_no_contents(spark, small):
    root = run_dir(spark, "test")
    ingest.build_curated_zone(spark, small, f"{root}/curated", ["users"])
    files = lake.list_files(spark, root)
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[-1].split("]")[0]
    listed = ingest.manifest(files).agg(F.sum("files")).first()[0]
    on_disk = sum(len(v) for v in _snapshot(f"{root}/curated", "users").values())
    assert listed == on_disk


def test_write_month_file_count(spark, small):
    zone = f"{run_dir(spark, 'test')}/{uuid.uuid4().hex}"
    raw = read_raw(spark, small, "users")
    rows = conform(raw.withColumn("group_by_date", F.lit("2020-01")), "users")
    lake.write_month(rows, zone, "users", "2020-01", 4)
    assert len(_files(f"{zone}/users/month=2020-01-01")) == 4


def test_file_count_follows_month_size(spark, small):
    zone = f"{run_dir(spark, 'test')}/curated"
    raw = read_raw(spark, small, "badges")
    ingest.backfill(raw, zone, "badges", rows_per_file=5)
    sizes = {r[0]: r[1] for r in raw.groupBy("group_by_date").count().collect()}
    for folder, files in _snapshot(zone, "badges").items():
        month = folder.split("=")[1]
        key = None if month == lake.NULL_PARTITION else month[:7]
        assert 1 <= len(files) <= -(-sizes[key] // 5)
    assert lake.read_zone_table(spark, zone, "badges").count() == raw.count()


def test_reports_agree_over_lake_warehouse_and_tables(spark, small):
    root = run_dir(spark, "test")
    zone = ingest.build_curated_zone(spark, small, f"{root}/curated", ["posts_questions"])
    db = warehouse.create_database(spark, f"{root}/warehouse")
    names = wh.build_warehouse(spark, zone, db, ["posts_questions"])
    direct = reports.answer_rate_by_year(read_conformed(spark, small, "posts_questions"))
    from_lake = reports.answer_rate_by_year(lake.read_zone_table(spark, zone, "posts_questions"))
    from_table = reports.answer_rate_by_year(spark.table(names["posts_questions"]))
    assert rows_of(direct) == rows_of(from_lake) == rows_of(from_table)
    assert rows_of(direct.repartition(7)) == rows_of(direct)


def test_curating_a_month_without_rows_leaves_it_empty(spark, small):
    zone = f"{run_dir(spark, 'test')}/curated"
    raw = read_raw(spark, small, "badges")
    month = raw.where(F.col("group_by_date").isNotNull()).select("group_by_date").first()[0]
    ingest.backfill(raw, zone, "badges")
    total = lake.read_zone_table(spark, zone, "badges").count()
    in_month = lake.read_month(spark, zone, "badges", month).count()
    ingest.curate_month(raw.where(F.col("group_by_date") != month), zone, "badges", month)
    assert lake.read_month(spark, zone, "badges", month).count() == 0
    assert lake.read_zone_table(spark, zone, "badges").count() == total - in_month


def test_file_pick_matches_exact_folder_names(spark, small):
    root = run_dir(spark, "test")
    zone = f"{root}/curated"
    raw = read_raw(spark, small, "posts_questions")
    ingest.backfill(raw, zone, "posts_questions")
    # A look-alike folder whose name contains the table name must not be picked.
    lake.write_months(conform(raw, "posts_questions"), zone, "posts_questions_archive")
    files = lake.list_files(spark, root)
    picked = ingest.manifest(ingest.pick_files(files, "curated", "posts_questions"))
    on_disk = _snapshot(zone, "posts_questions")
    assert picked.agg(F.sum("files")).first()[0] == sum(len(v) for v in on_disk.values())
    assert {r.table_name for r in picked.collect()} == {"posts_questions"}
    coverage = {r.table_name: r.months for r in ingest.coverage(files).collect()}
    dated = [d for d in on_disk if lake.NULL_PARTITION not in d]
    assert coverage["posts_questions"] == len(dated)
    assert coverage[None] == 2 * len(dated)
