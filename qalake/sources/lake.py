"""The lake: one folder per zone and table, one ``month=YYYY-MM-DD`` folder per month.

Layout: ``<zone_root>/<table>/month=<date>/part-*.parquet``; rows without a month sit
in Spark's NULL partition folder. Data files do not hold the ``month`` column; it
comes from the folder name. Months are replaced whole (overwrite of the month
folder, or a dynamic partition overwrite for many months at once), so reruns give
the same zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake import schemas
from qalake.sources.missing import require_missing

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
FILES_PER_MONTH = 4


def table_dir(zone_root: str, table: str) -> str:
    return f"{zone_root.rstrip('/')}/{table}"


def month_value(month: str | None) -> str:
    """'YYYY-MM' (or None) -> the partition folder value."""
    return NULL_PARTITION if month is None else f"{month}-01"


def month_dir(zone_root: str, table: str, month: str | None) -> str:
    return f"{table_dir(zone_root, table)}/{schemas.MONTH}={month_value(month)}"


def month_date(month: str) -> date:
    y, m = month.split("-")
    return date(int(y), int(m), 1)


def month_range(first: str, last: str) -> list[str]:
    """All 'YYYY-MM' months from first to last inclusive."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def write_month(df: DataFrame, zone_root: str, table: str, month: str | None,
                files: int = FILES_PER_MONTH) -> str:
    """Replace one month folder with exactly ``files`` data files (fewer if there are
    fewer rows). Rows are dealt round-robin, so files are even; the month column is
    dropped from the files. Other month folders are not touched."""
    path = month_dir(zone_root, table, month)
    df.drop(schemas.MONTH).repartition(files).write.mode("overwrite").parquet(path)
    return path


def write_months(df: DataFrame, zone_root: str, table: str, files_per_month: int | None = None,
                 rows_per_file: int | None = None, whole: bool = False, sorted_out: bool = False) -> None:
    """Replace every month present in ``df`` in one job (dynamic partition overwrite).

    With ``whole``, ``df`` is the whole table and replaces it, months without rows included.
    With ``sorted_out``, ``df`` is read from files that hold one month each. Its rows are written
    where they are read, without a shuffle, to no more files than these.

    By default rows are rebalanced on the month: adaptive execution packs small months
    into one task and splits a month that holds a large share of the table over many
    tasks, so file sizes follow the data and no task takes a whole hot month. With
    ``files_per_month`` rows shuffle on (month, salt), the salt a hash of the row id
    modulo that count, giving at most that many files per month. With
    ``rows_per_file`` each month's count is sized from its row count."""
    writer_input = None
    if rows_per_file:
        writer_input = _dealt(df, df.groupBy(F.col(schemas.MONTH).alias("_m")).agg(
            F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file))).alias("_files")))
    elif files_per_month:
        salt = F.pmod(F.xxhash64(F.col("id")), F.lit(files_per_month))
        writer_input = df.repartition(F.col(schemas.MONTH), salt)
    else:
        writer_input = df if sorted_out else df.hint("rebalance", schemas.MONTH)
    (writer_input.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
     .partitionBy(schemas.MONTH).parquet(table_dir(zone_root, table)))


def _dealt(df: DataFrame, sizes: DataFrame) -> DataFrame:
    """Shuffle rows so that each month is written as ``_files`` files. ``sizes`` has a row for
    each month ``_m``: the calendar bounds it, so it is broadcast."""
    sized = df.join(F.broadcast(sizes), df[schemas.MONTH].eqNullSafe(sizes["_m"])).drop("_m")
    salt = F.pmod(F.xxhash64(F.col("id")), F.col("_files"))
    return sized.repartition(F.col(schemas.MONTH), salt).drop("_files")


def in_months(months) -> F.Column:
    """Whether a row is of one of the months, given as dates; None is the month of undated rows."""
    dated = F.col(schemas.MONTH).isin([m for m in months if m is not None])
    return F.coalesce(dated, F.lit(None in months))


def compact_months(spark: SparkSession, zone_root: str, table: str, files: dict[date | None, int]) -> None:
    """Rewrite the given months of a lake table as so many files each, in one job.

    The new files replace a month's old ones only after all have been written."""
    sizes = spark.createDataFrame(list(files.items()), "_m date, _files int")
    rows = read_zone_table(spark, zone_root, table).where(in_months(files))
    (_dealt(rows, sizes).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(schemas.MONTH).parquet(table_dir(zone_root, table)))


def read_zone_table(spark: SparkSession, zone_root: str, table: str) -> DataFrame:
    """Every month of a lake table, with ``month`` from the folder names."""
    schema = schemas.with_month(schemas.schema_for(table))
    return spark.read.schema(schema).parquet(table_dir(zone_root, table))


def read_month(spark: SparkSession, zone_root: str, table: str, month: str) -> DataFrame:
    """One month of a lake table; the filter on the partition column prunes every other
    month folder before any file is opened."""
    return read_zone_table(spark, zone_root, table).where(F.col(schemas.MONTH) == F.lit(month_date(month)))


def existing_months(spark: SparkSession, zone_root: str, table: str) -> set[str]:
    """Months ('YYYY-MM') that have a folder in the lake table; empty if it is new."""
    try:
        months = read_zone_table(spark, zone_root, table).select(schemas.MONTH).distinct().collect()
    except AnalysisException as problem:
        require_missing(problem)
        return set()
    return {r[0].strftime("%Y-%m") for r in months if r[0] is not None}


def empty_months(spark: SparkSession, zone_root: str, table: str, months) -> None:
    """Leave each given month folder empty (a schema-only file), replacing its rows. None is
    the month of undated rows."""
    empty = spark.createDataFrame([], schemas.schema_for(table))
    for m in sorted(months, key=str):
        write_month(empty, zone_root, table, m, 1)


def list_files(spark: SparkSession, lake_root: str) -> DataFrame:
    """The lake's data files as a table: zone, table_name, month, file_name, bytes.

    Uses the binaryFile source selecting only the path, so file contents are never
    read; only the listing is."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(lake_root).select("path", "length"))
    rel = F.regexp_extract("path", r"^.*?/([^/]+)/([^/]+)/month=([^/]+)/([^/]+)$", 0)
    parts = [F.regexp_extract("path", r"/([^/]+)/([^/]+)/month=([^/]+)/([^/]+)$", i) for i in (1, 2, 3, 4)]
    value = parts[2]
    month = F.when(value == NULL_PARTITION, F.lit(None).cast("date")).otherwise(value.try_cast("date"))
    return files.where(rel != "").select(parts[0].alias("zone"), parts[1].alias("table_name"),
                                         month.alias("month"), parts[3].alias("file_name"),
                                         F.col("length").alias("bytes"))
