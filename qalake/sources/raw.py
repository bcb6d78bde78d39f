"""The raw zone: one Parquet table per source table, typed the way a CSV reader types it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qalake.operators.conform import conform


def raw_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(raw_path(data_dir, table))


def read_conformed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table and conform it (one projection over the scan)."""
    return conform(read_raw(spark, data_dir, table), table)


def stream_location(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str | None]:
    """Where a stream of a raw table's files is read: the table's folder, or, when the
    table is a single Parquet file, its parent folder with a file-name filter."""
    path = raw_path(data_dir, table)
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        return path, None
    return data_dir.rstrip("/"), path.rsplit("/", 1)[1]
