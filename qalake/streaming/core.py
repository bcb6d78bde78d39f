"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed to
    the shared folder), unless the session already chose a state store. Dedupe and
    per-user state grow with the number of keys, which the JVM heap should not hold."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_stream(spark: SparkSession, source_dir: str, schema: T.StructType, glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files in a folder as a stream of rows."""
    reader = spark.readStream.format("parquet").schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source_dir)


def run_complete(df: DataFrame, result_path: str, checkpoint: str) -> None:
    """Run a streaming aggregate until the available input is processed, rewriting the
    whole result table after each micro-batch (so a replayed batch writes the same)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    q = (df.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def run_append(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] = ()) -> None:
    """Run a stream into a Parquet file sink (exactly-once through its commit log)."""
    w = (df.writeStream.format("parquet").outputMode("append").option("path", path)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.start().awaitTermination()


def run_batches(df: DataFrame, handle, checkpoint: str, mode: str = "append") -> None:
    """Run a stream handing each micro-batch and its id to ``handle``, which must be
    idempotent per batch id (a restart may replay the last batch)."""
    q = (df.writeStream.outputMode(mode).foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
