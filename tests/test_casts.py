"""Lenient casts and time parsing (the inputs are made up for the tests)."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalake.functions import cast_int
from qalake.operators.conform import conform
from qalake.operators.validation import time_form
from qalake.plans import tables


def test_dirty_badge_rows_conform(spark):
    raw = spark.createDataFrame([
        ("1", "Alpha", "2020-01-31 23:59:59.999999 UTC", "7.0", "1", "True"),
        ("2", 'Two, "quoted"\nlines', "2020-02-01 00:00:00 UTC", None, "3", "false"),
        ("3", "NA", "2020-01-31 23:30:00-01:00", "3000000000", "2.9", "maybe"),
        ("4", None, None, "9", "x", None),
    ], "id string, name string, date string, user_id string, class string, tag_based string")
    raw = raw.withColumn("group_by_date", F.date_format(F.col("date").try_cast("timestamp"), "yyyy-MM"))
    out = [tuple(r) for r in conform(raw, "badges").orderBy("id").collect()]
    assert out == [
        (1, "Alpha", datetime(2020, 1, 31, 23, 59, 59, 999999), 7, 1, True, datetime(2020, 1, 1), date(2020, 1, 1)),
        (2, 'Two, "quoted"\nlines', datetime(2020, 2, 1), None, 3, False, datetime(2020, 2, 1), date(2020, 2, 1)),
        (3, "NA", datetime(2020, 2, 1, 0, 30), None, 2, None, datetime(2020, 2, 1), date(2020, 2, 1)),
        (4, None, None, 9, None, None, None, None),
    ]


def test_numeric_sources(spark):
    raw = spark.createDataFrame([(12.7, -12.7, 3e9, float("nan"))], "a double, b double, c double, d double")
    for col, expected in (("a", 12), ("b", -12), ("c", None), ("d", None)):
        assert raw.select(cast_int(F.col(col), T.DoubleType())).first()[0] == expected


def test_time_forms(spark):
    texts = ["2016-08-03 08:21:15.593000 UTC", "2013-01-23T09:23:38.939Z", "2019-08-28 15:35:33",
             "2015-09-15 21:23:10-03:00", None, "junk"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    forms = [r[0] for r in df.select(time_form(F.col("t"))).collect()]
    assert forms == ["utc", "iso_z", "plain", "offset", "null", "other"]
    parsed = [r[0] for r in df.select(F.col("t").try_cast("timestamp")).collect()]
    assert parsed[3] == datetime(2015, 9, 16, 0, 23, 10)


def test_unknown_table_and_missing_column(spark):
    df = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(ValueError):
        conform(df, "comments")
    with pytest.raises(ValueError):
        conform(df, "badges")


def test_extra_columns_kept_after_schema(spark):
    raw = spark.createDataFrame([(1, "n", "2020-01-01 00:00:00 UTC", 2, 1, True, "2020-01", "x")],
                                "id long, name string, date string, user_id long, class long, tag_based boolean, "
                                "group_by_date string, extra string")
    assert conform(raw, "badges").columns[-2:] == ["month", "extra"]


def test_conform_table_job_rejects_unknown_names(spark, small):
    with pytest.raises(ValueError):
        tables.conform_table(spark, small, "Badges")
    assert tables.conform_table(spark, small, "users").columns[-1] == "month"
