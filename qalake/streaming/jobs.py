"""Streaming jobs. Each library function takes a source folder of Parquet files (new
files are new rows), a state folder for checkpoints and output, and returns the
current result read back; calling it again on the same state folder resumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake import schemas
from qalake.functions import elapsed_days, weekday
from qalake.operators import reports
from qalake.operators.conform import CONFORMED_TABLES_SQL as _C
from qalake.operators.conform import conform
from qalake.operators.relational import earliest_first_key, interval
from qalake.session import ensure_utc, run_dir
from qalake.sources import exports
from qalake.sources.raw import stream_location
from qalake.streaming.core import read_stream, run_append, run_batches, run_complete, use_rocksdb_state

WATERMARK = "1 hour"  # allowed disorder of event times within an ordered stream


def _source(spark: SparkSession, source_dir: str, table: str, glob: str | None,
            files_per_batch: int | None) -> DataFrame:
    ensure_utc(spark)
    schema = spark.read.option("pathGlobFilter", glob or "*").parquet(source_dir).schema
    return read_stream(spark, source_dir, schema, glob, files_per_batch)


# ---------------------------------------------------------------- library functions

def answer_rate_by_year(spark: SparkSession, source_dir: str, state_dir: str, glob: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Keep the yearly answer-rate counts current over a stream of raw questions."""
    q = conform(_source(spark, source_dir, "posts_questions", glob, files_per_batch), "posts_questions")
    counts = q.groupBy(F.year("creation_date").alias("Year")).agg(
        F.count(F.lit(1)).alias("Number_of_Questions"),
        F.count_if(F.col("answer_count") > 0).alias("_answered"))
    run_complete(counts, f"{state_dir}/result", f"{state_dir}/checkpoint")
    out = spark.read.parquet(f"{state_dir}/result")
    return out.select("Year", "Number_of_Questions", F.round(
        F.lit(100.0) * F.col("_answered") / F.col("Number_of_Questions"), 1).alias("Percent_Questions_with_Answers")
    ).orderBy(F.col("Year").asc_nulls_first())


def badge_awards_by_month(spark: SparkSession, source_dir: str, state_dir: str, glob: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Distinct badge awards per (month, class) over a badge stream with repeats: a
    stateful dedupe on id feeds a running count."""
    use_rocksdb_state(spark)
    b = conform(_source(spark, source_dir, "badges", glob, files_per_batch), "badges")
    counts = (b.where(F.col("id").isNotNull()).dropDuplicates(["id"])
              .groupBy(schemas.MONTH, "class").agg(F.count(F.lit(1)).alias("awards")))
    run_complete(counts, f"{state_dir}/result", f"{state_dir}/checkpoint")
    return spark.read.parquet(f"{state_dir}/result")


def dedupe_badges(spark: SparkSession, source_dir: str, state_dir: str, glob: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Pass each badge id once; seen ids are kept in checkpointed state."""
    use_rocksdb_state(spark)
    b = conform(_source(spark, source_dir, "badges", glob, files_per_batch), "badges")
    run_append(b.where(F.col("id").isNotNull()).dropDuplicates(["id"]), f"{state_dir}/out", f"{state_dir}/checkpoint")
    return spark.read.parquet(f"{state_dir}/out")


def curate_months(spark: SparkSession, source_dir: str, state_dir: str, table: str = "badges",
                  glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Conform raw rows as they arrive and append them to their month partitions."""
    rows = conform(_source(spark, source_dir, table, glob, files_per_batch), table)
    run_append(rows, f"{state_dir}/{table}", f"{state_dir}/checkpoint", [schemas.MONTH])
    return spark.read.schema(schemas.with_month(schemas.schema_for(table))).parquet(f"{state_dir}/{table}")


def active_users_by_month(spark: SparkSession, questions_dir: str, answers_dir: str, state_dir: str,
                          questions_glob: str | None = None, answers_glob: str | None = None) -> DataFrame:
    """Exact distinct askers, answerers and active users per month over post streams.

    Each post yields (month, user, role) keys for its own role and for 'active'; a
    stateful dedupe keeps the first of each key, and a running count per (month,
    role) counts the non-NULL users."""
    use_rocksdb_state(spark)
    q = conform(_source(spark, questions_dir, "posts_questions", questions_glob, None), "posts_questions")
    a = conform(_source(spark, answers_dir, "posts_answers", answers_glob, None), "posts_answers")
    posts = (q.select(schemas.MONTH, "owner_user_id", F.lit("askers").alias("_role"))
             .unionByName(a.select(schemas.MONTH, "owner_user_id", F.lit("answerers").alias("_role")))
             .where(F.col(schemas.MONTH).isNotNull()))
    keys = posts.select(schemas.MONTH, "owner_user_id",
                        F.explode(F.array(F.col("_role"), F.lit("active"))).alias("role"))
    counts = (keys.dropDuplicates([schemas.MONTH, "owner_user_id", "role"])
              .groupBy(schemas.MONTH, "role").agg(F.count("owner_user_id").alias("users")))
    run_complete(counts, f"{state_dir}/result", f"{state_dir}/checkpoint")
    out = spark.read.parquet(f"{state_dir}/result")
    def role(r: str):
        return F.coalesce(F.max(F.when(F.col("role") == r, F.col("users"))), F.lit(0))

    return out.groupBy(schemas.MONTH).agg(role("askers").alias("askers"), role("answerers").alias("answerers"),
                                          role("active").alias("active")).orderBy(schemas.MONTH)


def load_monitor(spark: SparkSession, source_dir: str, state_dir: str, glob: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Each table-month's load status, kept current over a stream of log lines."""
    use_rocksdb_state(spark)
    log = _source(spark, source_dir, "load_log", glob, files_per_batch).dropDuplicates(["run_id"])
    latest = F.struct(F.col("started_at").isNotNull(), F.col("started_at"), F.col("run_id"))
    status = log.groupBy("table_name", "month").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("state") == "failed").alias("failures"),
        F.max_by("state", latest).alias("latest_state"),
        F.bool_or(F.col("state") == "success").alias("loaded"),
        F.max("ended_at").alias("last_ended_at"))
    run_complete(status, f"{state_dir}/result", f"{state_dir}/checkpoint")
    return spark.read.parquet(f"{state_dir}/result")


def first_gold_per_user(spark: SparkSession, badges_dir: str, users_dir: str, state_dir: str,
                        badges_glob: str | None = None, users_glob: str | None = None) -> DataFrame:
    """Each user's first gold badge over badge and user streams in any order.

    Both streams feed one per-user aggregate: the earliest sign-up and the earliest
    gold badge (NULL dates first, ties to the smaller id), so an earlier badge or an
    earlier sign-up arriving late updates the user's row."""
    use_rocksdb_state(spark)
    b = conform(_source(spark, badges_dir, "badges", badges_glob, None), "badges")
    u = conform(_source(spark, users_dir, "users", users_glob, None), "users")
    gold = F.struct(earliest_first_key(F.col("date"), F.col("id")).alias("_k"),
                    F.col("id").alias("badge_id"), F.col("name"), F.col("date"))
    empty_gold = F.lit(None).cast(b.select(gold.alias("g")).schema["g"].dataType)
    rows = (b.where((F.col("class") == 1) & F.col("user_id").isNotNull())
            .select(F.col("user_id"), F.lit(None).cast("timestamp").alias("signup"),
                    F.lit(False).alias("known"), gold.alias("gold"))
            .unionByName(u.where(F.col("id").isNotNull())
                         .select(F.col("id").alias("user_id"), F.col("creation_date").alias("signup"),
                                 F.lit(True).alias("known"), empty_gold.alias("gold"))))
    per_user = rows.groupBy("user_id").agg(F.min("signup").alias("signup"), F.max("known").alias("known"),
                                           F.min("gold").alias("gold"))
    run_complete(per_user, f"{state_dir}/result", f"{state_dir}/checkpoint")
    out = spark.read.parquet(f"{state_dir}/result").where(F.col("known") & F.col("gold").isNotNull())
    return out.select("user_id", F.col("gold.badge_id").alias("badge_id"), F.col("gold.name").alias("name"),
                      F.col("gold.date").alias("date"),
                      elapsed_days(F.col("signup"), F.col("gold.date")).alias("days"))


def fast_answers_by_weekday(spark: SparkSession, questions_dir: str, answers_dir: str, state_dir: str,
                            questions_glob: str | None = None, answers_glob: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Join question and answer streams within the one-hour bound; keep the pairs and
    report per weekday from them.

    With watermarks on both streams, Spark drops a question from join state once the
    answers' watermark passes its time plus the window (no later answer can pair).
    Answers stay in state: with no lower bound, any later question could pair."""
    use_rocksdb_state(spark)
    q = conform(_source(spark, questions_dir, "posts_questions", questions_glob, files_per_batch),
                "posts_questions")
    a = conform(_source(spark, answers_dir, "posts_answers", answers_glob, files_per_batch), "posts_answers")
    q = q.select(F.col("id").alias("question_id"), F.col("creation_date").alias("question_date"),
                 "accepted_answer_id").withWatermark("question_date", WATERMARK)
    a = a.select(F.col("id").alias("answer_id"), "parent_id",
                 F.col("creation_date").alias("answer_date")).withWatermark("answer_date", WATERMARK)
    cond = (q.question_id == a.parent_id) & (a.answer_date < q.question_date + interval(reports.HOUR))
    pairs = q.join(a, cond, "inner").select(weekday(F.col("question_date")).alias("question_day"),
                                            "accepted_answer_id", "question_id", "answer_id")
    run_append(pairs, f"{state_dir}/pairs", f"{state_dir}/checkpoint")
    return reports.fast_answer_counts(spark.read.parquet(f"{state_dir}/pairs"))


def ingest_exports(spark: SparkSession, source_dir: str, state_dir: str, glob: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Ingest delivered export files as they arrive: each file name once, its records
    routed to per-table monthly CSV. Each micro-batch lands and routes into folders
    named by its batch id with overwrite, so a replayed batch rewrites the same files."""
    use_rocksdb_state(spark)
    shards = _source(spark, source_dir, "export_shards", glob, files_per_batch).dropDuplicates(["file_name"])
    monthly = f"{state_dir}/monthly"

    def handle(batch: DataFrame, batch_id: int) -> None:
        landing = f"{state_dir}/landing/batch={batch_id}"
        exports.land_deliveries(batch, landing)
        for t in schemas.TABLES:
            records = exports.scan_landed(batch.sparkSession, landing, t)
            exports.route_by_month(records, t, f"{monthly}/batch={batch_id}")

    run_batches(shards, handle, f"{state_dir}/checkpoint")
    parts = []
    for t in schemas.TABLES:
        parts.append(exports.read_monthly(spark, f"{monthly}/batch=*", t)
                     .groupBy(schemas.MONTH).agg(F.count(F.lit(1)).alias("records"))
                     .select(F.lit(t).alias("table_name"), schemas.MONTH, "records"))
    return exports.union_all(parts)


# ---------------------------------------------------------------- jobs over the raw tables
# Each raw table is the stream's source: its folder, or its parent folder with a
# file-name filter when the table is a single file.

def _state(spark: SparkSession, name: str) -> str:
    ensure_utc(spark)
    return run_dir(spark, name)


def stream_answer_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly answer-rate report kept current over the question stream."""
    src, glob = stream_location(spark, data_dir, "posts_questions")
    return answer_rate_by_year(spark, src, _state(spark, "s-rate"), glob)


def stream_badge_awards_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct awards per month and class over the badge stream."""
    src, glob = stream_location(spark, data_dir, "badges")
    return badge_awards_by_month(spark, src, _state(spark, "s-awards"), glob)


def stream_dedupe_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each badge id passed once."""
    src, glob = stream_location(spark, data_dir, "badges")
    return dedupe_badges(spark, src, _state(spark, "s-dedupe"), glob)


def stream_curate_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Badges conformed into month partitions as they arrive."""
    src, glob = stream_location(spark, data_dir, "badges")
    return curate_months(spark, src, _state(spark, "s-curate"), "badges", glob)


def stream_active_users_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posting users per month over the question and answer streams."""
    (q, qg), (a, ag) = stream_location(spark, data_dir, "posts_questions"), stream_location(
        spark, data_dir, "posts_answers")
    return active_users_by_month(spark, q, a, _state(spark, "s-active"), qg, ag)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load status per table-month over the task-log stream."""
    src, glob = stream_location(spark, data_dir, "load_log")
    return load_monitor(spark, src, _state(spark, "s-loads"), glob)


def stream_first_gold_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first gold badge over badge and user streams."""
    (b, bg), (u, ug) = stream_location(spark, data_dir, "badges"), stream_location(spark, data_dir, "users")
    return first_gold_per_user(spark, b, u, _state(spark, "s-gold"), bg, ug)


def stream_fast_answers_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fast-answer weekday report over question and answer streams."""
    (q, qg), (a, ag) = stream_location(spark, data_dir, "posts_questions"), stream_location(
        spark, data_dir, "posts_answers")
    return fast_answers_by_weekday(spark, q, a, _state(spark, "s-fast"), qg, ag)


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered export files ingested into monthly CSV as they arrive."""
    src, glob = stream_location(spark, data_dir, "export_shards")
    return ingest_exports(spark, src, _state(spark, "s-exports"), glob)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final results, over raw views named after the tables.

STREAM_BADGE_AWARDS_BY_MONTH_SQL = _C + """
SELECT month, class, count(DISTINCT id)::BIGINT AS awards FROM b WHERE id IS NOT NULL GROUP BY month, class"""

STREAM_DEDUPE_BADGES_SQL = _C + " SELECT DISTINCT * FROM b WHERE id IS NOT NULL"

STREAM_CURATE_MONTHS_SQL = _C + " SELECT * FROM b"

STREAM_ACTIVE_USERS_BY_MONTH_SQL = _C + """
, p AS (SELECT month, owner_user_id, true AS asker FROM q UNION ALL SELECT month, owner_user_id, false FROM a)
SELECT month, count(DISTINCT owner_user_id) FILTER (WHERE asker)::BIGINT AS askers,
       count(DISTINCT owner_user_id) FILTER (WHERE NOT asker)::BIGINT AS answerers,
       count(DISTINCT owner_user_id)::BIGINT AS active
FROM p WHERE month IS NOT NULL GROUP BY month"""
