"""Upkeep of the lake: clean tables, formats, changed months, compaction, erasure, large files."""

import csv
import os
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from qalake import schemas
from qalake.plans import upkeep
from qalake.plans.ingest import backfill
from qalake.session import run_dir
from qalake.sources import lake, warehouse
from qalake.sources.large_csv import read_large_csv
from qalake.sources.raw import read_conformed, read_raw
from tests.conftest import duck, rows_of, sql_rows

CASES = {
    "build_clean_tables": (upkeep.build_clean_tables_job, upkeep.BUILD_CLEAN_TABLES_SQL),
    "store_table_in_format": (upkeep.store_table_in_format_job, upkeep.STORE_TABLE_IN_FORMAT_SQL),
    "erase_users": (upkeep.erase_users_job, upkeep.ERASE_USERS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    if not os.path.isdir(f"{data_root}/{folder}"):
        pytest.skip("no odd tables beside the scale folders")
    job, sql = CASES[name]
    assert rows_of(job(spark, f"{data_root}/{folder}")) == sql_rows(duck(f"{data_root}/{folder}"), sql)


def files_of(zone, table):
    """Every data file of a table with its time of change."""
    found = {}
    for folder, _, names in os.walk(f"{zone.removeprefix('file:')}/{table}"):
        found |= {f"{os.path.basename(folder)}/{n}": os.stat(f"{folder}/{n}").st_mtime_ns for n in names if n.endswith(".parquet")}
    return found


def test_clean_tables_are_stable(spark, small):
    tables = {t: read_conformed(spark, small, t) for t in schemas.TABLES}
    root = f"{run_dir(spark, 'test')}/clean"
    first = {r.table_name: r for r in upkeep.build_clean_tables(tables, root).collect()}
    clean = {t: upkeep.read_clean(spark, root, t) for t in tables}
    for r in upkeep.build_clean_tables(clean, f"{root}-again").collect():
        assert (r.input_rows, r.repeats, r.quarantined) == (first[r.table_name].clean_rows, 0, 0)
    doubled = {t: rows.unionByName(rows) for t, rows in tables.items()}
    for r in upkeep.build_clean_tables(doubled, f"{root}-doubled").collect():
        assert r[3:] == first[r.table_name][3:] and r.input_rows == 2 * first[r.table_name].input_rows
    reasons = {r.reason for r in upkeep.read_rejected(spark, root, "badges").collect()}
    assert first["badges"].quarantined == upkeep.read_rejected(spark, root, "badges").count() and reasons <= {"no user_id", "user_id not in users"}


def test_a_failed_replacement_keeps_the_table(spark, small):
    database = warehouse.create_database(spark, f"{run_dir(spark, 'test')}/warehouse")
    badges = read_conformed(spark, small, "badges")
    warehouse.replace_table(badges, f"{database}.b", "orc")
    with pytest.raises((PySparkException, Py4JJavaError), match="no-such-format"):
        warehouse.replace_table(badges.limit(1), f"{database}.b", "no-such-format")
    with pytest.raises(PySparkException):
        warehouse.replace_table(badges.withColumn("id", F.raise_error(F.lit("made up for the test")).cast("int")), f"{database}.b")
    assert rows_of(spark.table(f"{database}.b")) == rows_of(badges)
    again = warehouse.replace_table(badges.where("class = 1"), f"{database}.b", "parquet")
    assert rows_of(again) == rows_of(badges.where("class = 1"))
    assert [t.name for t in spark.catalog.listTables(database) if not t.isTemporary] == ["b"]


def test_only_changed_months_are_reloaded(spark, small):
    zone = f"{run_dir(spark, 'test')}/curated"
    badges = read_conformed(spark, small, "badges").dropDuplicates(["id"]).where("month IS NOT NULL")
    months = [r.month for r in badges.groupBy("month").count().where("count > 1").orderBy("month").limit(6).collect()]
    one = {m: badges.where(F.col("month") == m).orderBy("id").limit(1) for m in months}
    first_ids = [r.id for m in months for r in one[m].collect()]
    hit = lambda i: (F.col("id") == first_ids[i])
    old = (badges.withColumn("name", F.when(hit(0), None).otherwise(F.col("name"))).where(~hit(1))
           .unionByName(one[months[2]]).where(F.col("month") != months[3]))
    old = old.unionByName(badges.limit(1).withColumns({"month": F.lit(None).cast("date"), "group_by_date": F.lit(None).cast("timestamp")}))
    lake.write_months(old.orderBy(F.desc("id")), zone, "badges")
    before = files_of(zone, "badges")
    got = {r.month: (r.rows_before, r.rows_after) for r in upkeep.reload_changed_months(spark, {"badges": badges}, zone).collect()}
    n = {r["month"]: r["count"] for r in badges.groupBy("month").count().collect()}
    assert got == {months[0]: (n[months[0]],) * 2, months[1]: (n[months[1]] - 1, n[months[1]]), months[2]: (n[months[2]] + 1, n[months[2]]),
                   months[3]: (0, n[months[3]]), None: (1, 0)}
    after = files_of(zone, "badges")
    stayed = {k for k in before if not any(str(m or lake.NULL_PARTITION) in k for m in got)}
    assert stayed and all(after[k] == before[k] for k in stayed)
    assert rows_of(lake.read_zone_table(spark, zone, "badges")) == rows_of(badges)
    assert upkeep.reload_changed_months(spark, {"badges": badges}, zone).count() == 0


def test_small_files_are_merged(spark, small):
    zone = f"{run_dir(spark, 'test')}/curated"
    for digit in range(3):  # each batch adds a file to every month it has rows for
        (read_conformed(spark, small, "badges").where(F.col("id") % 3 == digit).coalesce(1)
         .write.mode("append").partitionBy("month").parquet(f"{zone}/badges"))
    rows = rows_of(lake.read_zone_table(spark, zone, "badges"))
    got = upkeep.compact_month_files(spark, zone).collect()
    assert any(r.files_before > 1 for r in got) and all(r.files_after == 1 for r in got) and sum(r.rows for r in got) == len(rows)
    merged = files_of(zone, "badges")
    assert rows_of(lake.read_zone_table(spark, zone, "badges")) == rows
    upkeep.compact_month_files(spark, zone)
    assert files_of(zone, "badges") == merged


def test_nothing_of_erased_users_is_left(spark, small):
    root = run_dir(spark, "test")
    zone, database = f"{root}/curated", warehouse.create_database(spark, f"{root}/warehouse")
    for t in schemas.TABLES:
        backfill(read_raw(spark, small, t), zone, t)
    upkeep.build_warehouse(spark, zone, database)
    ids = spark.createDataFrame([(1,), (2,), (2,), (999_999_999,)], "id int")
    before = files_of(zone, "badges")
    touched = upkeep.erase_users(spark, ids, zone, database).collect()
    assert touched
    hit = {str(r.month or lake.NULL_PARTITION) for r in touched if r.table_name == "badges"}
    assert all(files_of(zone, "badges")[k] == v for k, v in before.items() if not any(m in k for m in hit))
    for t in schemas.TABLES:
        for rows in (lake.read_zone_table(spark, zone, t), spark.table(f"{database}.{t}_partitioned")):
            for column in {"users": ["id"], "badges": ["user_id"]}.get(t, ["owner_user_id", "last_editor_user_id"]):
                assert rows.where(F.col(column).isin(1, 2)).count() == 0
    assert upkeep.erase_users(spark, ids, zone, database).count() == 0


@pytest.mark.parametrize("block", ["200", "3000", "128m"])
def test_large_csv_in_blocks_of_any_size(spark, tmp_path, block):
    rng = random.Random(1)
    rows = [[str(i), "".join(rng.choices('ab,\n" é🙂\r|', k=2000 if i % 90 == 0 else rng.randint(0, 30))), rng.choice(["", "x", " y "])]
            for i in range(900)]  # made up, with line breaks and quotes everywhere
    with open(tmp_path / "large.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([["id", "text", "more"], *rows])
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key, value in zip(before, (block, "1"), strict=True):
            spark.conf.set(key, value)
        got = read_large_csv(spark, str(tmp_path / "large.csv"), ["id", "text", "more"]).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(map(tuple, got), key=lambda r: int(r[0])) == [tuple(x or None for x in r) for r in rows]
