"""Streams fed in several files across restarts (rows are made up or taken from the
test tables and split into arrival files by the test)."""

import glob
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from qalake.operators import reports
from qalake.operators.conform import conform
from qalake.operators.loads import load_status
from qalake.session import run_dir
from qalake.sources.raw import read_raw
from qalake.streaming import jobs
from tests.conftest import rows_of


def _arrive(df, folder, name, parts):
    """Write rows as ``parts`` files in a landing folder, split by a column hash."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}-{i}")


def _collect_files(folder):
    flat = f"{folder}-flat"
    os.makedirs(flat, exist_ok=True)
    for i, f in enumerate(sorted(glob.glob(f"{folder}/*/*.parquet"))):
        shutil.copy(f, f"{flat}/part-{i:04d}.parquet")
    return flat


def test_dedupe_and_curate_survive_restart(spark, small):
    root = run_dir(spark, "test")
    badges = read_raw(spark, small, "badges")
    repeated = badges.unionByName(badges.where(F.col("id") % 7 == 0))
    _arrive(repeated, f"{root}/stage", "b", 4)
    flat = _collect_files(f"{root}/stage")
    # First run sees half of the files, the restart sees all of them.
    src = f"{root}/src"
    os.makedirs(src)
    files = sorted(os.listdir(flat))
    for f in files[: len(files) // 2]:
        shutil.copy(f"{flat}/{f}", src)
    jobs.dedupe_badges(spark, src, f"{root}/dedupe", files_per_batch=1)
    jobs.curate_months(spark, src, f"{root}/curate", "badges", files_per_batch=1)
    for f in files[len(files) // 2:]:
        shutil.copy(f"{flat}/{f}", src)
    deduped = jobs.dedupe_badges(spark, src, f"{root}/dedupe", files_per_batch=1)
    curated = jobs.curate_months(spark, src, f"{root}/curate", "badges", files_per_batch=1)
    conformed = conform(repeated, "badges")
    assert rows_of(curated) == rows_of(conformed)
    assert rows_of(deduped) == rows_of(conformed.dropDuplicates(["id"]))


def _arrive_in_time_order(df, folder, parts):
    """Write rows as ``parts`` files covering consecutive creation_date ranges, with
    file times in the same order, as an ordered stream delivers them."""
    t = F.col("creation_date").try_cast("timestamp")
    ranked = df.withColumn("_b", F.coalesce(F.ntile(parts).over(Window.orderBy(t.asc_nulls_first())), F.lit(1)))
    os.makedirs(folder)
    for i in range(1, parts + 1):
        tmp = f"{folder}-tmp/{i}"
        ranked.where(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(tmp)
        target = f"{folder}/part-{i:04d}.parquet"
        shutil.copy(glob.glob(f"{tmp}/*.parquet")[0], target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
    return folder


def test_fast_answers_stream_matches_batch(spark, small):
    root = run_dir(spark, "test")
    q, a = read_raw(spark, small, "posts_questions"), read_raw(spark, small, "posts_answers")
    got = jobs.fast_answers_by_weekday(spark, _arrive_in_time_order(q, f"{root}/q", 4),
                                       _arrive_in_time_order(a, f"{root}/a", 4), f"{root}/state",
                                       files_per_batch=1)
    expected = reports.fast_answers_by_weekday(conform(q, "posts_questions"), conform(a, "posts_answers"))
    assert rows_of(got) == rows_of(expected)


def test_first_gold_stream_late_signup(spark):
    # Made-up users and badges: user 1's earlier sign-up and earlier gold badge arrive last.
    root = run_dir(spark, "test")
    users = "id long, display_name string, about_me string, age double, creation_date string, " \
            "last_access_date string, location string, reputation long, up_votes long, down_votes long, " \
            "views long, profile_image_url string, website_url string, group_by_date string"
    badges = "id long, name string, date string, user_id long, class long, tag_based boolean, group_by_date string"
    u1 = [(1, "a", None, None, "2020-01-10 00:00:00 UTC", "2021-01-01 00:00:00 UTC", None, 1, 0, 0, 0, None, None,
           "2020-01")]
    u2 = [(1, "a", None, None, "2020-01-01 00:00:00 UTC", "2021-01-01 00:00:00 UTC", None, 1, 0, 0, 0, None, None,
           "2020-01")]
    b1 = [(10, "Late", "2020-03-01 00:00:00 UTC", 1, 1, False, "2020-03")]
    b2 = [(9, "Early", "2020-02-01 00:00:00 UTC", 1, 1, False, "2020-02"),
          (8, "Bronze", "2020-01-15 00:00:00 UTC", 1, 3, False, "2020-01")]
    spark.createDataFrame(u1, users).write.parquet(f"{root}/u/1")
    spark.createDataFrame(b1, badges).write.parquet(f"{root}/b/1")
    first = jobs.first_gold_per_user(spark, f"{root}/b/*", f"{root}/u/*", f"{root}/state")
    assert [tuple(r)[:3] + (r.days,) for r in first.collect()] == [(1, 10, "Late", 51)]
    spark.createDataFrame(u2, users).write.parquet(f"{root}/u/2")
    spark.createDataFrame(b2, badges).write.parquet(f"{root}/b/2")
    second = jobs.first_gold_per_user(spark, f"{root}/b/*", f"{root}/u/*", f"{root}/state")
    assert [tuple(r)[:3] + (r.days,) for r in second.collect()] == [(1, 9, "Early", 31)]


def _two_arrivals(df, root, name):
    """Split rows into two arrival folders (the second repeats some first-half rows)."""
    first = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == 0)
    second = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == 1).unionByName(first.limit(25))
    first.write.parquet(f"{root}/{name}/1")
    return second, f"{root}/{name}"


def test_running_aggregates_survive_restart(spark, small):
    root = run_dir(spark, "test")
    q = read_raw(spark, small, "posts_questions")
    b = read_raw(spark, small, "badges")
    log = read_raw(spark, small, "load_log")
    rest = {}
    for name, df in (("q", q), ("b", b), ("l", log)):
        rest[name], _ = _two_arrivals(df, root, name)
    jobs.answer_rate_by_year(spark, f"{root}/q/*", f"{root}/sq")
    jobs.badge_awards_by_month(spark, f"{root}/b/*", f"{root}/sb")
    jobs.load_monitor(spark, f"{root}/l/*", f"{root}/sl")
    for name in ("q", "b", "l"):
        rest[name].write.parquet(f"{root}/{name}/2")
    rate = jobs.answer_rate_by_year(spark, f"{root}/q/*", f"{root}/sq")
    awards = jobs.badge_awards_by_month(spark, f"{root}/b/*", f"{root}/sb")
    status = jobs.load_monitor(spark, f"{root}/l/*", f"{root}/sl")
    all_q = spark.read.parquet(f"{root}/q/*")
    assert rows_of(rate) == rows_of(reports.answer_rate_by_year(conform(all_q, "posts_questions")))
    cb = conform(b, "badges")
    assert rows_of(awards) == rows_of(cb.groupBy("month", "class").agg(F.count_distinct("id").alias("awards")))
    assert rows_of(status) == rows_of(load_status(log))


def test_tables_stored_as_folders_stream_too(spark, small):
    root = run_dir(spark, "test")
    badges = read_raw(spark, small, "badges")
    badges.repartition(3).write.parquet(f"{root}/tables/badges.parquet")
    got = jobs.stream_dedupe_badges(spark, f"{root}/tables")
    assert rows_of(got) == rows_of(conform(badges, "badges").dropDuplicates(["id"]))
