"""State history, backlog, closing curve and cohorts: reference statements, laws and edge cases."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck
from issuelens.operators import activity, history, merge
from issuelens.plans import activity as jobs
from issuelens.plans.current import CURRENT_ISSUES_SQL

FOLDERS = ["odd", "sf0.01"]
STAGED = "repo string, created_at timestamp, closed_at timestamp, days_open decimal(12,1), is_closed boolean, author_login string"


@pytest.mark.parametrize("folder", FOLDERS)
def test_state_history_matches_its_statement_and_the_current_issues(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = jobs.issue_state_history(spark, data_dir).cache()
    assert_same(got, duck(data_dir, jobs.ISSUE_STATE_HISTORY_SQL))
    assert got.where("valid_to <= valid_from or loads < 1").count() == 0
    last = got.where("valid_to is null").select("repo", "issue_id", "state")
    assert_same(last, duck(data_dir, f"select repo, id, state from ({CURRENT_ISSUES_SQL})"))


def test_state_history_follows_reopened_issues_and_null_states(spark):
    def row(day, state, comments=0, repo="a/a", number=1):
        return (repo, number, f"2026-12-{day:02d}T00:00:00Z", comments, None, state)

    rows = [
        row(1, "open"), row(2, "open"), row(2, "open"), row(2, "closed", comments=-1), row(4, "closed"), row(5, None),
        row(6, None), row(7, "open"), row(3, "Open", repo="A/a"), row(1, "open", repo=None), row(1, "open", number=None),
    ]
    table = spark.createDataFrame(
        rows, "repo string, id long, loaded_at string, comments long, closed_at string, state string"
    )
    got = history.state_history(table).orderBy("repo", "valid_from").collect()
    day = lambda r: (r.valid_from.day, r.valid_to and r.valid_to.day)
    assert [(r.repo, r.state, *day(r), r.loads) for r in got] == [
        ("A/a", "Open", 3, None, 1),
        ("a/a", "open", 1, 4, 2), ("a/a", "closed", 4, 5, 1), ("a/a", None, 5, 7, 2), ("a/a", "open", 7, None, 1),
    ]
    assert history.state_history(table.where("false")).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_backlog_matches_its_statement_and_adds_up(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = jobs.weekly_backlog(spark, data_dir).cache()
    assert_same(got, duck(data_dir, jobs.WEEKLY_BACKLOG_SQL))
    before = collections.defaultdict(lambda: (None, 0))
    for r in got.orderBy("repo", "week_ending").collect():
        week, still_open = before[r.repo]
        assert week is None or r.week_ending - week == dt.timedelta(days=7)
        assert r.open_issues == still_open + r.opened - r.closed >= 0
        before[r.repo] = (r.week_ending, r.open_issues)


def test_backlog_of_quiet_weeks_and_issues_closed_before_they_opened(spark):
    at = lambda *day: dt.datetime(2026, *day)
    rows = [
        ("a/a", at(6, 7, 23), at(6, 29), None, True, None),  # a Sunday, and a Monday three weeks later
        ("a/a", at(6, 8), at(5, 1), None, True, None),
        ("a/a", None, at(5, 1), None, True, None),
        ("b/b", at(6, 10), None, None, True, None),
    ]
    got = activity.weekly_backlog(spark.createDataFrame(rows, STAGED)).orderBy("repo", "week_ending")
    assert [(r.repo, str(r.week_ending)[5:], r.opened, r.closed, r.open_issues) for r in got.collect()] == [
        ("a/a", "06-07", 1, 0, 1), ("a/a", "06-14", 1, 1, 1), ("a/a", "06-21", 0, 0, 1), ("a/a", "06-28", 0, 0, 1),
        ("a/a", "07-05", 0, 1, 0), ("b/b", "06-14", 1, 0, 1),
    ]


@pytest.mark.parametrize("folder", FOLDERS)
def test_closing_curve_matches_a_plain_estimate(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    staged = jobs._staged_current_issues(spark, data_dir).where("days_open is not null")
    ages = collections.defaultdict(list)
    for r in staged.select("repo", "days_open", "is_closed").collect():
        ages[r.repo].append((r.days_open, r.is_closed))
    want = {}
    for repo, own in ages.items():
        share = 1.0
        for days in sorted({d for d, closed in own if closed}):
            at_risk = sum(d >= days for d, _ in own)
            closed = sum(d == days and c for d, c in own)
            share *= 1 - closed / at_risk
            want[repo, days] = (at_risk, closed, pytest.approx(share, abs=1e-12))
    got = jobs.close_time_curve(spark, data_dir).collect()
    assert {(r.repo, r.days): (r.at_risk, r.closed, r.share_open) for r in got} == want and len(got) == len(want)
    assert all(0 <= r.share_open <= 1 for r in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_cohorts_match_their_statement_and_count_every_author_once(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = jobs.contributor_cohorts(spark, data_dir).cache()
    assert_same(got, duck(data_dir, jobs.CONTRIBUTOR_COHORTS_SQL))
    sizes = {(r.repo, r.cohort_month): r.authors for r in got.where("months_later = 0").collect()}
    assert all(r.authors <= sizes[r.repo, r.cohort_month] for r in got.collect())


def test_no_issues_give_no_rows(spark):
    none = spark.createDataFrame([], STAGED)
    for operator in (activity.weekly_backlog, activity.close_time_curve, activity.contributor_cohorts):
        assert operator(none).count() == 0


def test_current_issues_prefer_the_row_created_first_among_equals(spark):
    rows = [(1, "a/a", None, None, "open", None, at, None, None, None, "2026-12-01T00:00:00Z") for at in
            (None, "2026-01-02T00:00:00Z", "2026-01-02T00:00:00+05:00")]
    schema = "id long, repo string, number long, title string, state string, author_login string, created_at string," \
             " closed_at string, labels array<string>, comments long, loaded_at string"
    kept = merge.current_issues(spark.createDataFrame(rows, schema)).select(F.col("created_at")).collect()
    assert [r.created_at for r in kept] == ["2026-01-02T00:00:00+05:00"]
