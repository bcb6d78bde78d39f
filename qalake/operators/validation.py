"""Data-quality checks over raw and conformed tables.

Each check is one aggregate per table (a single scan), unioned across tables; none
collects rows to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalake import schemas
from qalake.functions import cast_to, month_key, parse_time

# Time-text forms seen in raw exports, as (form, pattern), tested in this order.
TIME_FORMS = (
    ("utc", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6} UTC$"),
    ("iso_z", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"),
    ("plain", r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"),
    ("offset", r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}$"),
)


def time_form(text) -> F.Column:
    """Classify raw time text: utc, iso_z, plain, offset, null or other."""
    form = F.when(text.isNull(), F.lit("null"))
    for name, pattern in TIME_FORMS:
        form = form.when(text.rlike(pattern), F.lit(name))
    return form.otherwise(F.lit("other"))


def parse_source_times(raw: DataFrame, column: str = "creation_date") -> DataFrame:
    """Rows per time form, and how many of them fall in another UTC month than the
    stored ``group_by_date`` names."""
    text = F.col(column)
    moved = month_key(parse_time(text)) != F.col("group_by_date")
    return (raw.select(time_form(text).alias("form"), moved.alias("_moved"))
            .groupBy("form").agg(F.count(F.lit(1)).alias("rows"), F.count_if("_moved").alias("moved_month"))
            .orderBy("form"))


def cast_failures(raw: DataFrame, table: str) -> DataFrame:
    """Per conformed column: raw non-NULL values, and values present in the raw table
    (not NULL, not NaN) that became NULL when conformed. One scan, one aggregate."""
    schema = schemas.schema_for(table)
    source = {f.name: f.dataType for f in raw.schema.fields}
    aggs = []
    for f in schema.fields:
        r = F.col(f"`{f.name}`")
        present = r.isNotNull()
        if isinstance(source[f.name], (T.DoubleType, T.FloatType)):
            present = present & ~F.isnan(r)
        conformed = cast_to(r, source[f.name], f.dataType)
        aggs += [F.count(r).alias(f"n_{f.name}"), F.count_if(present & conformed.isNull()).alias(f"f_{f.name}")]
    wide = raw.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("raw_non_null"),
                              F.col(f"f_{f.name}").alias("failed")) for f in schema.fields])
    return wide.select(F.lit(table).alias("table_name"), F.inline(rows))


def repeated_rows(raw: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows (NULL equals NULL, NaN equals NaN) and distinct ids."""
    # One aggregate over the whole row (map-side combined), then totals over it.
    grouped = raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("id").alias("distinct_ids"),
    ).select(F.lit(table).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
             "distinct_rows", "distinct_ids")


def distinct_months(raw: DataFrame, table: str) -> DataFrame:
    """Rows per stored month key, the NULL key included."""
    return raw.groupBy(F.col("group_by_date").alias("month")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"), "month", "rows")


def undated_rows(raw: DataFrame, table: str) -> DataFrame:
    """Raw rows with no usable month: NULL month key, or a time that does not parse."""
    col = schemas.TIME_COLUMN[table]
    bad = F.col("group_by_date").isNull() | parse_time(F.col(col)).isNull()
    return raw.where(bad).select(F.lit(table).alias("table_name"), F.col("id").cast("long").alias("id"),
                                 F.col(col).cast("string").alias("raw_time"))
