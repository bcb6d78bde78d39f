"""Batches in which Spark hands rows to Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def for_texts(rows: DataFrame, most: int = 250) -> DataFrame:
    """Let a batch hold at most ``most`` rows. Spark's default of 10,000 suits numbers; as many
    texts would take a large part of an executor's memory. A smaller setting stays."""
    conf = rows.sparkSession.conf
    if not 0 < int(conf.get(_ROWS)) <= most:
        conf.set(_ROWS, str(most))
    return rows


def map_rows(rows: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]],
             columns: list[StructField | str], size: int = 250) -> DataFrame:
    """Stream the rows of each partition, in their order, through ``function``.

    It gets and yields tuples; ``columns`` names and types what it yields. A partition is never
    held as a whole, only ``size`` result rows at a time."""
    schema = StructType()
    for column in columns:
        schema = schema.add(column if isinstance(column, StructField) else StructType.fromDDL(column)[0])
    made = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        for out in batched(function(read), size):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), made.types, strict=True)], schema=made)

    return rows.mapInArrow(run, schema)
