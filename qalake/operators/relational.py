"""Joins, first-per-key selection, numbering and top-k with the pipeline's semantics.

First-per-key uses a grouped ``min`` over a sortable struct rather than a window: the
aggregate combines map-side, so a key holding a third of all rows is reduced in
every task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalake.session import shared_dir


def earliest_first_key(ts: Column, *tiebreak: Column) -> Column:
    """A struct that sorts NULL times first, then by time, then by the tie-breaks."""
    return F.struct(ts.isNotNull().alias("_has"), ts.alias("_ts"),
                    *[c.alias(f"_t{i}") for i, c in enumerate(tiebreak)])


def first_per_key(df: DataFrame, keys: list[str], order: Column, cols: list[str]) -> DataFrame:
    """The row with the smallest ``order`` per key, as ``keys + cols``.

    ``order`` must be a struct whose ordering is total on the rows (include a unique
    tie-break). Runs as a partial-then-final aggregate.
    """
    packed = F.struct(order.alias("_o"), *[F.col(c) for c in cols])
    out = df.groupBy(*keys).agg(F.min(packed).alias("_p"))
    return out.select(*keys, *[F.col(f"_p.{c}").alias(c) for c in cols])


def interval(window: timedelta) -> Column:
    """A day-time interval literal for a Python timedelta."""
    micros = (window.days * 86_400 + window.seconds) * 1_000_000 + window.microseconds
    return F.expr(f"INTERVAL '{micros / 1_000_000:.6f}' SECOND")


def join_within(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                left_ts: str, right_ts: str, window: timedelta,
                lower_bound: bool = False, how: str = "inner") -> DataFrame:
    """Equi-join with a one-sided time bound: ``right_ts < left_ts + window``.

    With ``lower_bound`` the right time must also be at or after the left time.
    Spark plans the equality as the shuffle key and evaluates the bound in the join.
    """
    lt, rt = left[left_ts], right[right_ts]
    cond = (left[left_key] == right[right_key]) & (rt < lt + interval(window))
    if lower_bound:
        cond = cond & (rt >= lt)
    return left.join(right, cond, how)


def number_rows(df: DataFrame, key: str, order: list[Column], name: str = "seq") -> DataFrame:
    """Number rows 1, 2, ... within each key by ``order`` (which must make rows unique).

    A global range-partitioned sort by (key, order) gives each task a slice of keys;
    each row's position in its slice comes from the sorted order, and a small table of
    per-(slice, key) counts gives each slice's offset within its key. A key holding a
    large share of all rows is therefore spread over many tasks, never gathered into
    one as a window partitioned by the key would. The sorted slices are checkpointed
    to the shared folder once, so both uses see the same range boundaries."""
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(key), *order]
    ranked = (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    shared_dir(spark)
    ranked = ranked.checkpoint(eager=True)
    slices = ranked.groupBy("_pid", key).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = ranked.join(slices.select("_pid", key, "_first", "_offset"), ["_pid", key])
    seq = (F.col("_row") - F.col("_first") + F.col("_offset") + 1).cast("int")
    return numbered.withColumn(name, seq).drop("_pid", "_row", "_first", "_offset")


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows by ``order``; planned as a single TakeOrderedAndProject."""
    return df.orderBy(*order).limit(k)


def _unmatched(side: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``side`` whose key matches no key of ``other`` (NULL keys never match).
    The other side is reduced to its distinct keys first, so a key shared by a huge
    number of rows is one row before the shuffle."""
    keys = other.select(F.col(other_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return side.join(keys, side[key] == keys["_k"], "left_anti")


def outer_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str) -> DataFrame:
    """A left or full outer equi-join written as an inner join plus the unmatched rows.

    Column names of the two sides must differ. The inner part is the only place where
    matching rows meet, and adaptive execution can split a hot key there on either
    side, which it cannot do for the preserved side's partner in an outer join. The
    unmatched parts are anti joins against distinct keys."""
    if how not in ("left", "full"):
        raise ValueError(f"unsupported outer join {how!r}")
    inner = left.join(right, left[left_key] == right[right_key], "inner")
    cols = inner.columns
    left_only = _unmatched(left, left_key, right, right_key)
    left_only = left_only.select(*[F.col(c) if c in left.columns else
                                   F.lit(None).cast(right.schema[c].dataType).alias(c) for c in cols])
    out = inner.unionByName(left_only)
    if how == "full":
        right_only = _unmatched(right, right_key, left, left_key)
        right_only = right_only.select(*[F.col(c) if c in right.columns else
                                         F.lit(None).cast(left.schema[c].dataType).alias(c) for c in cols])
        out = out.unionByName(right_only)
    return out
