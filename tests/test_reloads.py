"""Reloads leave nothing behind, and faults other than a missing folder are raised."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalake.functions.casts import cast_int, cast_timestamp
from qalake.operators.graph import connected_components, pagerank
from qalake.plans.ingest import backfill
from qalake.sources import lake
from qalake.sources.missing import require_missing
from qalake.sources.raw import read_raw


def test_whole_backfill_drops_a_month_that_left(spark, small, tmp_path):
    raw = read_raw(spark, small, "badges")
    months = sorted(r[0] for r in raw.select("group_by_date").distinct().collect() if r[0])
    backfill(raw, str(tmp_path), "badges")
    backfill(raw.where(F.col("group_by_date") != months[3]), str(tmp_path), "badges")
    assert lake.existing_months(spark, str(tmp_path), "badges") == set(months) - {months[3]}


def test_other_faults_are_raised(spark, tmp_path):
    assert lake.existing_months(spark, f"{tmp_path}/none", "badges") == set()
    with pytest.raises(AnalysisException):
        try:
            spark.range(1).select("nothing")
        except AnalysisException as problem:
            require_missing(problem)


def test_casts_of_odd_texts(spark):
    rows = spark.createDataFrame([("12.9999999999", "12:30"), ("-3.99999999999", "2015-01-02 03:04:05 UTC"), ("1.2e1", "T12:30")], "n string, t string")
    got = rows.select(cast_int(F.col("n"), T.StringType()), cast_timestamp(F.col("t"), T.StringType()).isNull()).collect()
    assert [tuple(r) for r in got] == [(12, True), (-3, False), (12, True)]


def test_graph_rounds_go_on_until_settled(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 40)], "src int, dst int")
    assert {r.component for r in connected_components(chain).collect()} == {1}
    with pytest.raises(ValueError):
        pagerank(chain, tol=0)
