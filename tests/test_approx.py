"""Approximate and sampling jobs against exact versions, within their stated error."""

import math

from pyspark.sql import functions as F

from qalake.operators import entities
from qalake.operators import reports
from qalake.plans import reports as report_jobs
from qalake.plans import tables
from qalake.sources.raw import read_conformed, read_raw


def _within_rank_bounds(values, q, got):
    n = len(values)
    lo = max(1, math.floor((q - 0.01) * n))
    hi = min(n, math.ceil((q + 0.01) * n))
    return values[lo - 1] <= got <= values[hi - 1]


def test_badge_earners_within_five_percent(spark, data_root):
    data = f"{data_root}/sf0.1"
    b = read_conformed(spark, data, "badges")
    exact = {r.name: (r.a, r.e) for r in b.groupBy("name").agg(
        F.count_distinct("id").alias("a"), F.count_distinct("user_id").alias("e")).collect()}
    got = {r.name: (r.awards, r.earners) for r in report_jobs.approx_badge_earners_by_name(spark, data).collect()}
    assert got.keys() == exact.keys()
    for name, (awards, earners) in got.items():
        assert awards == exact[name][0]
        assert abs(earners - exact[name][1]) <= 0.05 * exact[name][1] + 1


def test_badge_earners_keep_one_sketch_per_name(spark):
    badges = spark.createDataFrame([(1, "a", 7), (1, "a", 7), (2, "a", 7), (3, None, None), (None, "b", 8)], "id int, name string, user_id int")
    found = entities.badge_earners_by_name(badges)
    assert [tuple(r) for r in found.collect()] == [(None, 1, 0), ("a", 2, 1), ("b", 0, 1)]
    steps = [x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if "approx_count_distinct" in x]
    assert steps and not any("id#" in x.split("keys=[")[1].split("]")[0] for x in steps)


def test_active_users_within_five_percent(spark, data_root):
    data = f"{data_root}/sf0.1"
    q, a = read_conformed(spark, data, "posts_questions"), read_conformed(spark, data, "posts_answers")
    exact = {r.month: r for r in entities.active_users_by_month(q, a).collect()}
    got = {r.month: r for r in report_jobs.approx_active_users_by_month(spark, data).collect()}
    assert got.keys() == exact.keys()
    for m, r in got.items():
        for c in ("askers", "answerers", "active"):
            assert abs(r[c] - exact[m][c]) <= 0.05 * exact[m][c] + 1


def test_delay_quantiles_within_rank_bounds(spark, data_root):
    data = f"{data_root}/sf0.1"
    q, a = read_conformed(spark, data, "posts_questions"), read_conformed(spark, data, "posts_answers")
    firsts = reports.first_answer_delays(q, a).where(F.col("first_answer").isNotNull()).select(
        "question_day", ((F.unix_micros("first_answer") - F.unix_micros("asked")) / 1e6).alias("d")).collect()
    by_day = {}
    for r in firsts:
        by_day.setdefault(r.question_day, []).append(r.d)
    for r in report_jobs.approx_first_answer_delay_quantiles(spark, data).collect():
        values = sorted(by_day[r.question_day])
        assert r.answered == len(values)
        assert _within_rank_bounds(values, 0.5, r.p50_seconds)
        assert _within_rank_bounds(values, 0.9, r.p90_seconds)


def test_reputation_quantiles_within_rank_bounds(spark, data_root):
    data = f"{data_root}/sf0.1"
    users = reports.user_tenure(read_conformed(spark, data, "users"), report_jobs.TENURE_AS_OF).collect()
    groups = {}
    for r in users:
        groups.setdefault(r.user_Tenure, []).append(r.reputation)
    for r in report_jobs.approx_reputation_quantiles_by_tenure(spark, data).collect():
        values = sorted(v for v in groups[r.user_Tenure] if v is not None)
        assert r.users == len(groups[r.user_Tenure])
        if values:
            assert _within_rank_bounds(values, 0.5, r.p50_reputation)
            assert _within_rank_bounds(values, 0.9, r.p90_reputation)


def test_sample_is_a_subset_of_expected_size(spark, data_root):
    data = f"{data_root}/sf0.1"
    raw = read_raw(spark, data, "posts_questions").select("id", "creation_date", "answer_count")
    n, p = raw.count(), 0.01
    sample = tables.sample_questions(spark, data).collect()
    assert abs(len(sample) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    counts = {}
    for r in raw.collect():
        counts[tuple(r)] = counts.get(tuple(r), 0) + 1
    for r in sample:
        assert counts.get(tuple(r), 0) > 0
    assert sorted(map(tuple, sample)) == sorted(map(tuple, tables.sample_questions(spark, data).collect()))
