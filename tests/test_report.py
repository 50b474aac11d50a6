"""Report panels and current-state merges against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck, rows
from issuelens.plans import current, report

CASES = [
    (report.filter_options, report.FILTER_OPTIONS_SQL),
    (report.filtered_issues, report.FILTERED_ISSUES_SQL),
    (report.issue_kpis, report.ISSUE_KPIS_SQL),
    (report.issues_by_state, report.ISSUES_BY_STATE_SQL),
    (report.weekly_issues, report.WEEKLY_ISSUES_SQL),
    (report.weekly_issues_by_repo, report.WEEKLY_ISSUES_BY_REPO_SQL),
    (report.top_contributors, report.TOP_CONTRIBUTORS_SQL),
    (report.summary_for_repos, report.SUMMARY_FOR_REPOS_SQL),
    (report.summary_read, report.SUMMARY_READ_SQL),
    (current.current_repos, current.CURRENT_REPOS_SQL),
    (current.repo_profile, current.REPO_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_current_issues_keys(spark, request, folder):
    """Ties left open by the rule may differ in other columns, so compare the ranking keys."""
    data_dir = request.getfixturevalue(folder)
    keys = "repo, id, loaded_at, comments, closed_at, state, title"
    got = current.current_issues(spark, data_dir).selectExpr(*keys.split(", "))
    want = duck(data_dir, f"select {keys} from ({current.CURRENT_ISSUES_SQL})")
    assert_same(got, want)


def test_report_refresh_publishes_every_panel(spark, sf001):
    from issuelens.plans import report as plans_report

    root, run_id, counts = plans_report.refresh_panels(spark, sf001)
    singles = {
        "filtered_issues": plans_report.filtered_issues,
        "filter_options": plans_report.filter_options,
        "issue_kpis": plans_report.issue_kpis,
        "issues_by_state": plans_report.issues_by_state,
        "weekly_issues": plans_report.weekly_issues,
        "top_contributors": plans_report.top_contributors,
        "summary_for_repos": plans_report.summary_for_repos,
    }
    assert set(counts) == set(singles)
    for name, job in singles.items():
        written = spark.read.parquet(f"{root}/{name}/run={run_id}")
        alone = job(spark, sf001)
        assert counts[name] == written.count()
        assert rows(written.select(*alone.columns).collect()) == rows(alone.collect()), name


def test_numbered_spans_tasks(spark):
    from pyspark.sql import functions as F

    from issuelens.operators.report import numbered

    df = spark.range(0, 20000, 1, 9).select(
        (F.col("id") * 7919 % 20000).alias("k"), (F.col("id") % 13).alias("v")
    )
    got = numbered(df.repartition(11), F.col("k").desc(), totals=[("lo", "min", "v"), ("hi", "max", "v")])
    out = got.collect()
    assert len(out) == 20000
    assert all(r["position"] == 20000 - r["k"] for r in out)
    assert {(r["lo"], r["hi"]) for r in out} == {(0, 12)}


@pytest.mark.parametrize("n", [50_000, 200_000])
def test_every_repository_is_numbered_once(spark, n):
    from pyspark.sql import functions as F

    from issuelens.operators import report as operators
    from issuelens.operators.summary import repo_issue_summary

    created = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 86_400)
    staged = spark.range(n).select(
        (F.col("id") + 1).alias("issue_id"),
        F.format_string("own/%07d", F.col("id") * 7919 % n).alias("repo"),
        F.lit("open").alias("state"),
        F.lit(False).alias("is_closed"),
        F.lit("ann").alias("author_login"),
        created.alias("created_at"),
        F.lit(None).cast("timestamp").alias("closed_at"),
        F.lit(1).cast("decimal(10,1)").alias("days_open"),
    )
    choices = operators.filter_options(staged).select("position", "repo", "min_date", "max_date").collect()
    lines = operators.ordered_summary(repo_issue_summary(staged)).collect()
    for got in (choices, lines):
        assert sorted((r["position"], r["repo"]) for r in got) == [
            (i + 1, f"own/{i:07d}") for i in range(n)
        ]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_current_issue_summary_counts(spark, request, folder):
    """Counts follow from the ranking keys alone, so they are compared in full.

    Ages and authors may differ where the merge rule leaves a tie open, so
    they are not compared here.  Each repository counts every id once: the
    number of distinct ids among its current rows that carry a state.
    """
    data_dir = request.getfixturevalue(folder)
    got = current.current_issue_summary(spark, data_dir).select(
        "repo", "total_issues", "open_issues", "closed_issues"
    )
    want = duck(
        data_dir,
        f"""
        with cur as ({current.CURRENT_ISSUES_SQL})
        select repo, count(distinct id), count(*) filter (where state <> 'closed'),
               count(*) filter (where state = 'closed')
        from cur where state is not null group by repo
        """,
    )
    assert_same(got, want)
