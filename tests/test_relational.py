"""Join and ranking operators against Spark's own operators on made-up rows."""

from pyspark.sql import functions as F

from qalake.operators import entities
from qalake.operators.relational import outer_join
from tests.conftest import rows_of


def test_outer_join_equals_native(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (5, "e")], "lk int, lv string")
    right = spark.createDataFrame([(1, "x")] * 50 + [(2, "y"), (3, "z"), (None, "w")], "rk int, rv string")
    for how in ("left", "full"):
        expected = left.join(right, left.lk == right.rk, how)
        assert rows_of(outer_join(left, right, "lk", "rk", how)) == rows_of(expected)


def test_badge_numbering_with_one_hot_user(spark):
    # Made-up badges: user 1 holds most rows, with tied and NULL dates.
    rows = [(i, 1, f"n{i}", None if i % 97 == 0 else f"2020-01-{1 + i % 28:02d} 00:00:00") for i in range(1, 3000)]
    rows += [(5000 + i, 2 + i % 5, "m", f"2021-02-{1 + i % 27:02d} 10:00:00") for i in range(200)]
    df = spark.createDataFrame(rows, "id int, user_id int, name string, d string").select(
        "id", "user_id", "name", F.col("d").cast("timestamp").alias("date"))
    got = {r.id: r.seq for r in entities.badge_order_per_user(df.unionByName(df.limit(40))).collect()}
    ordered = sorted(df.collect(), key=lambda r: (r.user_id, r.date is not None, r.date or 0, r.id))
    expected, last, n = {}, None, 0
    for r in ordered:
        n = n + 1 if r.user_id == last else 1
        last = r.user_id
        expected[r.id] = n
    assert got == expected
