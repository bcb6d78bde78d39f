"""Report semantics on small hand-made rows (all rows are made up for the tests)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from qalake import schemas
from qalake.operators import reports


AS_OF = "2022-01-01 00:00:00"


def ts(text):
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text else None


def frame(spark, table, rows, cols):
    """Conformed-schema rows with only the named columns set."""
    schema = schemas.with_month(schemas.schema_for(table))
    full = []
    for r in rows:
        values = dict(zip(cols, r))
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def golden(spark):
    users = frame(spark, "users", [
        (1, ts("2020-01-01 00:00:00"), 100), (2, ts("2020-01-01 23:00:00"), 201),
        (3, ts("2021-07-02 00:00:00"), 10), (4, ts("2021-07-02 00:00:01"), 7), (5, None, 50),
    ], ["id", "creation_date", "reputation"])
    badges = frame(spark, "badges", [
        (10, 1, "Alpha", 3, ts("2020-01-05 00:00:00")), (11, 1, "Beta", 1, ts("2020-01-09 00:00:00")),
        (12, 1, "Gamma", 1, ts("2020-01-09 00:00:00")), (13, 2, "Beta", 1, ts("2020-01-03 01:00:00")),
        (14, 3, "Gamma", 1, ts("2021-06-30 12:00:00")), (15, 99, "Delta", 1, ts("2020-03-01 00:00:00")),
        (16, None, "Delta", 1, ts("2020-03-01 00:00:00")),
    ], ["id", "user_id", "name", "class", "date"])
    questions = frame(spark, "posts_questions", [
        (100, ts("2020-01-05 10:00:00"), 3, 202), (101, ts("2020-01-05 23:30:00"), 1, None),
        (102, ts("2020-01-05 12:00:00"), 0, None), (103, ts("2021-01-04 09:00:00"), 1, 204),
        (104, ts("2021-01-05 09:00:00"), None, None), (105, ts("2021-01-03 08:00:00"), 0, None),
    ], ["id", "creation_date", "answer_count", "accepted_answer_id"])
    answers = frame(spark, "posts_answers", [
        (200, 100, ts("2020-01-05 10:10:00")), (201, 100, ts("2020-01-05 10:59:59")),
        (202, 100, ts("2020-01-06 10:00:00")), (203, 101, ts("2020-01-06 00:15:00")),
        (204, 103, ts("2021-01-04 10:00:00")), (205, 104, ts("2021-01-05 08:00:00")),
        (206, 999, ts("2021-01-05 09:30:00")),
    ], ["id", "parent_id", "creation_date"])
    return users, badges, questions, answers


def tuples(df):
    return [tuple(r) for r in df.collect()]


def test_answer_rate_by_year(golden):
    _, _, q, _ = golden
    assert tuples(reports.answer_rate_by_year(q)) == [(2020, 3, 66.7), (2021, 3, 33.3)]


def test_first_gold_badges(golden):
    u, b, _, _ = golden
    assert tuples(reports.first_gold_badges(b, u)) == [("Beta", 2, 5.0), ("Gamma", 1, -1.0)]


def test_fast_answers_by_weekday(golden):
    _, _, q, a = golden
    assert tuples(reports.fast_answers_by_weekday(q, a)) == [(1, 2, 3, 66.67), (3, 0, 1, 0.0)]


def test_tenure_cohorts(golden):
    u, b, _, _ = golden
    assert tuples(reports.tenure_cohorts(u, b, AS_OF)) == [
        (None, 1, 50.0, 0.0), (0.0, 1, 7.0, 0.0), (1.0, 1, 10.0, 1.0), (2.0, 2, 151.0, 2.0)]


def test_questions_answered_within(golden):
    _, _, q, a = golden
    assert tuples(reports.questions_answered_within(q, a)) == [(1, 4, 2, 50.0), (2, 1, 0, 0.0), (3, 1, 0, 0.0)]


def test_repeated_user_multiplies_badges_only(golden):
    u, b, _, _ = golden
    u2 = u.unionByName(u.where(F.col("id") == 1))
    assert tuples(reports.tenure_cohorts(u2, b, AS_OF))[-1] == (2.0, 2, 151.0, 4.0)
    assert tuples(reports.first_gold_badges(b, u2)) == [("Beta", 2, 5.0), ("Gamma", 1, -1.0)]


def test_empty_inputs_give_empty_reports(spark):
    def empty(t):
        return spark.createDataFrame([], schemas.with_month(schemas.schema_for(t)))
    u, b, q, a = empty("users"), empty("badges"), empty("posts_questions"), empty("posts_answers")
    assert reports.answer_rate_by_year(q).columns == ["Year", "Number_of_Questions",
                                                       "Percent_Questions_with_Answers"]
    for df in (reports.answer_rate_by_year(q), reports.first_gold_badges(b, u),
               reports.fast_answers_by_weekday(q, a), reports.tenure_cohorts(u, b, AS_OF)):
        assert df.count() == 0
