"""The physical plans Spark chooses: pushdown, pruning, top-k, no Python evaluation."""

from qalake.plans import reports as report_jobs
from qalake.plans import tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_only_needed_columns(spark, small):
    p = plan(report_jobs.answer_rate_by_year(spark, small))
    read_schemas = [s for s in p.split("ReadSchema: ")[1:]]
    assert read_schemas and all("body" not in s.split(">")[0] for s in read_schemas)


def test_gold_filter_reaches_the_scan(spark, small):
    p = plan(tables.gold_badges(spark, small))
    assert "EqualTo(class,1)" in p.split("PushedFilters: ")[1].split("]")[0]


def test_top_k_is_one_sorted_limit(spark, small):
    p = plan(report_jobs.first_gold_badges(spark, small))
    assert "TakeOrderedAndProject" in p


def test_no_python_in_reports(spark, small):
    for job in (report_jobs.answer_rate_by_year, report_jobs.first_gold_badges, report_jobs.tenure_cohorts,
                report_jobs.fast_answers_by_weekday, report_jobs.questions_answered_within_hour):
        p = plan(job(spark, small))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
