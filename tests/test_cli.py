"""The command-line runner."""

import pytest

from qalake.__main__ import main, resolve
from qalake.plans import reports
from qalake.session import run_dir
from qalake.sources import lake
from qalake.sources.raw import read_raw


def test_resolve_names_jobs():
    assert resolve("reports.answer_rate_by_year") is reports.answer_rate_by_year
    with pytest.raises(SystemExit):
        resolve("reports.nothing_here")
    with pytest.raises(SystemExit):
        resolve("answer_rate_by_year")


def test_months_fill_one_lake(spark, small):
    lake_root = f"{run_dir(spark, 'test')}/lake"
    raw = read_raw(spark, small, "badges")
    months = [r[0] for r in raw.where("group_by_date IS NOT NULL").select("group_by_date").distinct().sort("group_by_date").limit(2).collect()]
    for month in (*months, months[0]):
        main(["load-month", small, "--lake", lake_root, "--table", "badges", "--month", month])
    loaded = lake.read_zone_table(spark, f"{lake_root}/curated", "badges")
    assert loaded.count() == raw.where(raw.group_by_date.isin(months)).count()
    assert lake.existing_months(spark, f"{lake_root}/curated", "badges") == set(months)


@pytest.mark.parametrize("options", [[], ["--lake", "x", "--table", "badges"], ["--lake", "x", "--table", "badges", "--month", "2015-13"]])
def test_a_month_load_needs_its_target(small, options):
    with pytest.raises(SystemExit):
        main(["load-month", small, *options])


def test_runs_a_job_to_parquet(spark, small):
    out = f"{run_dir(spark, 'test')}/out"
    main(["reports.answer_rate_by_year", small, "--out", out])
    assert spark.read.parquet(out).count() == reports.answer_rate_by_year(spark, small).count()
