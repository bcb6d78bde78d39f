"""Tag, expert and retention jobs against reference SQL and on rows made up for the tests."""

import os

import pytest

from qalake.operators import community as operators
from qalake.plans import community
from tests.conftest import duck, rows_of, sql_rows

CASES = {
    "related_tags": (community.related_tags, community.RELATED_TAGS_SQL),
    "tag_share_by_month": (community.tag_share_by_month, community.TAG_SHARE_BY_MONTH_SQL),
    "tag_experts": (community.tag_experts, community.TAG_EXPERTS_SQL),
    "route_open_questions": (community.route_open_questions, community.ROUTE_OPEN_QUESTIONS_SQL),
    "reputation_by_badge_count": (community.reputation_by_badge_count, community.REPUTATION_BY_BADGE_COUNT_SQL),
    "signup_cohort_retention": (community.signup_cohort_retention, community.SIGNUP_COHORT_RETENTION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    if not os.path.isdir(f"{data_root}/{folder}"):
        pytest.skip("no odd tables beside the scale folders")
    job, sql = CASES[name]
    got = rows_of(job(spark, f"{data_root}/{folder}"))
    assert got == sql_rows(duck(f"{data_root}/{folder}"), sql) and got


def test_estimates_over_ranges_are_close(spark, data_root):
    folder = f"{data_root}/sf0.1"
    exact = {r[0]: r[1:] for r in duck(folder).sql(community.ACTIVE_USERS_OVER_RANGES_SQL).fetchall()}
    got = {r[0]: tuple(r)[1:] for r in community.approx_active_users_over_ranges(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(a - b) <= 0.05 * b + 1 for m in exact for a, b in zip(got[m], exact[m], strict=True))


def test_tags_are_compared_exactly(spark):
    rows = [(1, "a|b|a||B"), (1, "a|b|a||B"), (2, "b|a"), (3, "a"), (4, ""), (5, None), (6, " a|b")]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in operators.related_tags(spark.createDataFrame(rows, "id int, tags string")).collect()}
    assert got == {("B", "a"): (1, 3, 1 / 3), ("B", "b"): (1, 3, 1 / 3), ("a", "b"): (2, 4, 0.5), (" a", "b"): (1, 3, 1 / 3)}


def test_cohorts_without_posts_keep_month_zero(spark):
    import datetime as dt
    day = lambda m: dt.date(2020, m, 1)
    users = spark.createDataFrame([(1, day(1)), (1, day(3)), (2, day(1)), (3, day(2)), (4, None)], "id int, month date")
    posts = spark.createDataFrame([(1, day(4)), (1, day(4)), (3, day(1)), (4, day(5)), (9, day(5))], "owner_user_id int, month date")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in operators.signup_cohort_retention(users, posts, posts).collect()}
    assert got == {(day(1), 0): (2, 0, 0.0), (day(1), 3): (2, 1, 50.0), (day(2), 0): (1, 0, 0.0)}
