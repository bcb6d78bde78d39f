"""One large CSV file, read by many tasks.

Quoted fields may hold line breaks, so a task that starts in the middle of a file can't tell
whether a line begins a record. The number of quotes before it can: it is even between records.
Spark cuts the file into blocks of whole lines, one pass counts the quotes of each block, and
then every task knows where its records begin. Records that reach into the next block are put
together from their parts. Spark parses the records.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.sources.exports import CSV_READ


def _lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def _block_states(lines: DataFrame) -> dict[tuple[str, int], tuple[bool, int]]:
    """For each block: whether it starts inside a record, and in which block that one began.

    One small row per block (of 128 MB by default) comes to the Spark driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, int], list] = {}
        for batch in batches:
            files, blocks = batch.column("file").to_pylist(), batch.column("block").to_numpy()
            quotes = batch.column("quotes").to_numpy()
            cuts = [0, *(i for i in range(1, len(files)) if blocks[i] != blocks[i - 1] or files[i] != files[i - 1]), len(files)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if start < end:
                    state = seen.setdefault((files[start], int(blocks[start])), [0, False, False])
                    odd = (state[0] + np.cumsum(quotes[start:end])) % 2
                    state[:] = int(odd[-1]), state[1] or bool((odd == 0).any()), state[2] or bool((odd == 1).any())
        rows = [(*block, *state) for block, state in seen.items()]
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = [pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["file", "block", "odd", "even_end", "odd_end"])

    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counted = lines.select("file", "block", quotes.alias("quotes")).mapInArrow(count, "file string, block bigint, odd int, even_end boolean, odd_end boolean")
    states, last, inside, began = {}, None, False, 0
    for row in sorted(counted.collect()):
        if row.file != last:
            last, inside, began = row.file, False, 0
        states[row.file, row.block] = inside, began
        if not inside or row.odd_end:  # a record ends in this block, or none was open
            began = row.block
        inside ^= bool(row.odd)
    return states


def read_large_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Every record of headed CSV files as text columns, each file read by many tasks.

    The dialect is that of ``exports.CSV_READ``; lines end with ``\\n``. An empty field, quoted or
    not, is NULL. The header must be ``columns``. The files are read once to count quotes, once
    for the records inside blocks and once for those that reach over a border."""
    lines = _lines(spark, path)
    header = next(csv.reader([lines.select("value").first()[0]]))
    if header != columns:
        raise ValueError(f"the header of {path} is {header}, not {columns}")
    states = _block_states(lines)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole records have no ``began``; parts have the block in which theirs began."""
        block, began, held, odd, header = None, None, [], False, False
        for batch in batches:
            out = []
            for file, start, line in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if (file, start) != block:
                    if held:
                        out.append((*block, block[1] if began is None else began, "\n".join(held)))
                    block, held, odd, header = (file, start), [], False, start == 0
                    odd, began = states[block]
                    began = began if odd else None
                held.append(line)
                odd ^= line.count('"') % 2 == 1
                if not odd:
                    if not header:
                        out.append((file, start, began, "\n".join(held)))
                    began, held, header = None, [], False
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*out, strict=True)) or [()] * 4, [pa.string(), pa.int64(), pa.int64(), pa.string()], strict=True)],
                ["file", "block", "began", "record"])
        if held:
            yield pa.RecordBatch.from_arrays(
                [pa.array([block[0]]), pa.array([block[1]]), pa.array([block[1] if began is None else began]), pa.array(["\n".join(held)])],
                ["file", "block", "began", "record"])

    parts = lines.mapInArrow(records, "file string, block bigint, began bigint, record string")
    whole = parts.where(F.col("began").isNull()).select("record")
    pieces = F.sort_array(F.collect_list(F.struct("block", "record")))
    joined = parts.where(F.col("began").isNotNull()).groupBy("file", "began").agg(pieces.alias("pieces"))
    joined = joined.select(F.array_join(F.col("pieces.record"), "\n").alias("record"))
    schema = ", ".join(f"`{c}` string" for c in columns)
    return whole.unionByName(joined).select(F.from_csv("record", schema, CSV_READ).alias("r")).select("r.*")
