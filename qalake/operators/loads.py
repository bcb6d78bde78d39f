"""The load task log: per table-month status and what is still pending."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_status(log: DataFrame) -> DataFrame:
    """Per (table_name, month) with an attempt: distinct attempts, failures, the state
    of the latest attempt (by started_at, then larger run_id), whether any attempt
    succeeded, and the latest non-NULL ended_at. A repeated log line counts once."""
    attempts = log.dropDuplicates(["run_id"])
    latest = F.struct(F.col("started_at").isNotNull(), F.col("started_at"), F.col("run_id"))
    return attempts.groupBy("table_name", "month").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("state") == "failed").alias("failures"),
        F.max_by("state", latest).alias("latest_state"),
        F.bool_or(F.col("state") == "success").alias("loaded"),
        F.max("ended_at").alias("last_ended_at"),
    )


def pending_months(raw_months: DataFrame, log: DataFrame) -> DataFrame:
    """(table_name, month) pairs with raw rows but no successful load attempt.

    ``raw_months`` holds (table_name, month) for every raw row's non-NULL month key."""
    loaded = log.where(F.col("state") == "success").select("table_name", "month").distinct()
    present = raw_months.where(F.col("month").isNotNull()).distinct()
    return present.join(loaded, ["table_name", "month"], "left_anti")
