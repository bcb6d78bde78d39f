"""The warehouse: Spark catalog tables over the lake.

External tables point at curated lake folders (no copy); managed tables are full,
month-partitioned copies. Both are plain catalog tables, so reports read them with
``spark.table`` and filters on ``month`` prune partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake import schemas

_OVERWRITE = "spark.sql.sources.partitionOverwriteMode"


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_database(spark: SparkSession, location: str, prefix: str = "qalake") -> str:
    """A new database whose managed tables live under ``location``."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(name)} LOCATION '{location}'")
    return name


def create_external_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Declare a table over existing Parquet files, schema and month partitions taken
    from the files, and register every month folder as a partition."""
    spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
    spark.sql(f"CREATE TABLE {_q(name)} USING parquet LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def create_partitioned_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Create or fully replace a managed copy of ``source`` partitioned by month.

    A source that is partitioned by month itself is copied without a shuffle."""
    return replace_table(spark.table(source), target, sorted_out=_has_months(spark, source))


def replace_table(rows: DataFrame, name: str, fmt: str = "parquet", sorted_out: bool = False) -> DataFrame:
    """Store month-partitioned rows as a managed table in any format that Spark can write.

    They are written beside an earlier table of that name, whatever its format, which is
    exchanged for the new one at the end. Readers miss the table only while it is renamed, and a
    failed write, such as one in an unknown format, leaves the earlier table as it was. Rows that
    are ``sorted_out`` come from files that hold one month each, and are written where they are read."""
    spark, mark = rows.sparkSession, uuid.uuid4().hex[:10]
    staged, earlier = f"{name}_new_{mark}", f"{name}_old_{mark}"
    try:
        (rows if sorted_out else rows.hint("rebalance", schemas.MONTH)).write.format(fmt).partitionBy(schemas.MONTH).saveAsTable(staged)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {_q(staged)}")
        raise
    replaces = spark.catalog.tableExists(name)
    if replaces:
        _rename(spark, name, earlier)
    try:
        _rename(spark, staged, name)
    except Exception:
        if replaces:
            _rename(spark, earlier, name)
        raise
    if replaces:
        spark.sql(f"DROP TABLE {_q(earlier)}")
    return spark.table(name)


def _has_months(spark: SparkSession, name: str) -> bool:
    return schemas.MONTH in [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def _rename(spark: SparkSession, name: str, to: str) -> None:
    spark.sql(f"ALTER TABLE {_q(name)} RENAME TO {_q(to)}")
    if _has_months(spark, to):
        spark.catalog.recoverPartitions(to)  # the partitions have moved with the table


def scan_table(spark: SparkSession, name: str, fmt: str | None = None) -> DataFrame:
    """Read a warehouse table by catalog name, or by its path if a storage format is given."""
    return spark.read.format(fmt).load(name) if fmt else spark.table(name)


def publish_table(df: DataFrame, name: str, mode: str = "overwrite", fmt: str = "parquet") -> DataFrame:
    """Store a result as a managed table; overwrite by default, so reruns replace it.

    ``fmt`` is any format that Spark can write tables in."""
    df.write.format(fmt).mode(mode).saveAsTable(name)
    return df.sparkSession.table(name)


def load_months_into_table(rows: DataFrame, target: str, months: list[str | None]) -> None:
    """Replace many month partitions of a partitioned table in one job. None is the month of
    undated rows.

    ``rows`` holds the new rows of these months and no others. A month without rows ends
    empty; the files of all other months stay as they are."""
    spark = rows.sparkSession
    # Distinct months are bounded by the calendar.
    present = {r[0] and r[0].strftime("%Y-%m") for r in rows.select(schemas.MONTH).distinct().collect()}
    previous = spark.conf.get(_OVERWRITE)
    spark.conf.set(_OVERWRITE, "dynamic")
    try:
        (rows.select(*spark.table(target).columns).hint("rebalance", schemas.MONTH)
         .write.insertInto(target, overwrite=True))
    finally:
        spark.conf.set(_OVERWRITE, previous)
    for month in sorted(set(months) - present, key=str):
        load_month_into_table(spark, rows.limit(0), target, month)


def load_month_into_table(spark: SparkSession, month_rows: DataFrame, target: str, month: str | None) -> DataFrame:
    """Replace one month partition of a partitioned table with the given rows; other
    partitions are left as they are (a static-partition INSERT OVERWRITE)."""
    view = f"qalake_month_{uuid.uuid4().hex[:10]}"
    cols = [c for c in spark.table(target).columns if c != schemas.MONTH]
    value = f"DATE '{month}-01'" if month else "NULL"
    month_rows.select(*cols).createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {_q(target)} PARTITION ({schemas.MONTH} = {value}) "
              f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(target).where(F.col(schemas.MONTH).eqNullSafe(F.expr(value).cast("date")))


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Register DataFrames as temporary views under the given names and run SQL over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
