"""Bounded samples of labelled documents for classifiers that are fitted with numpy."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalake.llm.batches import for_texts


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def balanced_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` ids of each label (all, where there are fewer), the same ones in
    every run. ``rows`` has ``doc_id``, which decides, and no null labels. Returns ``_id`` and
    the label; join texts to it with a broadcast, which the sample's size bounds."""
    rows = rows.select(F.col("doc_id").alias("_id"), label)
    counts = rows.groupBy(F.col(label).alias("_label")).agg(F.count(F.lit(1)).alias("_n"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "_id"), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(counts, F.col(label) == F.col("_label")).where(draw * F.col("_n") < per_label).select("_id", label)


def score_texts(rows: DataFrame, score: Callable, schema: str) -> DataFrame:
    """Add the columns of ``schema`` to ``doc_id`` for every row.

    ``score`` maps a text column to one array per added column, in the tasks."""
    names = [c.split()[0] for c in schema.split(",")]

    def run(batches):
        for batch in batches:
            found = score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], ["doc_id", *names])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return for_texts(rows).select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {schema}")
