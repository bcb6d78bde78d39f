"""Session helpers shared by every job.

Month, year and weekday all depend on the session time zone, so every job pins it
to UTC. Jobs that write files place them under a fresh folder inside the shared
folder the cluster names in ``spark.checkpoint.dir``; the same folder also holds
checkpoints that cut the lineage of iterative jobs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which all month and weekday logic assumes."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh temporary folder,
    which is then registered as its checkpoint folder; on a cluster the setting is
    required, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="qalake-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/qalake-{name}-{uuid.uuid4().hex[:12]}"


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


class RunFolder:
    """A folder that one run of an iterative job makes for its own state.

    ``keep`` writes a DataFrame there and reads it back, which cuts its lineage and survives
    lost executors. Earlier states that a later one replaces are deleted, so the folder holds
    one copy however many rounds a job takes."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.path, self._n, self._last = spark, run_dir(spark, name), 0, {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Store the next state of ``name`` and delete the one before it."""
        self._n += 1
        path = f"{self.path}/{name}-{self._n}"
        df.write.parquet(path)
        if name in self._last:
            _delete(self.spark, self._last[name])
        self._last[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_bucketed(self, df: DataFrame, column: str) -> DataFrame:
        """Store a DataFrame as a table bucketed on a column, which joins on that column read
        without shuffling it again."""
        name = f"bucketed_{uuid.uuid4().hex}"
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (df.repartition(n, column).write.bucketBy(n, column).sortBy(column)
         .option("path", f"{self.path}/{name}").saveAsTable(name))
        self._last[name] = f"{self.path}/{name}"
        return self.spark.table(name)

    def drop(self, *names: str) -> None:
        """Delete states that are no longer read; without names, all bucketed tables."""
        for name in names or [x for x in self._last if x.startswith("bucketed_")]:
            if name.startswith("bucketed_"):
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            if name in self._last:
                _delete(self.spark, self._last.pop(name))
