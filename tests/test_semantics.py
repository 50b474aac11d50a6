"""Staging and summary rules on test-built rows, properties of the report, and plan shapes."""

from __future__ import annotations

import datetime as _dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import rows
from issuelens.functions.time import floor_div
from issuelens.operators import report, staging, summary
from issuelens.plans import ingest as ingest_plans
from issuelens.plans import report as report_plans
from issuelens.plans import summary as summary_plans
from issuelens.plans.ingest import ISSUES_TABLE, REPOS_TABLE, refresh_raw
from issuelens.sources.snapshots import read_published

AS_OF = "2027-01-01T00:00:00Z"
RAW_SCHEMA = (
    "id bigint, repo string, number bigint, title string, state string, author_login string, "
    "created_at string, closed_at string, labels array<string>, comments bigint, loaded_at string"
)
LOADED = "2026-12-01T00:00:00.000000+00:00"


def raw(i, repo, state, author, created, closed):
    # Made-up raw issue row.
    return (i, repo, i, f"t{i}", state, author, created, closed, [], 0, LOADED)


def made_up_rows():
    return [
        # ages that round at the half: 0.05 days is 72 minutes
        raw(1, "r/a", "closed", "Zed", "2026-01-01T00:00:00Z", "2026-01-01T01:12:00Z"),
        raw(2, "r/a", "closed", "amy", "2026-01-01T00:00:00Z", "2026-01-01T01:11:59Z"),
        # an offset and milliseconds
        raw(3, "r/a", "closed", "amy", "2026-01-01T00:00:00-05:00", "2026-01-03T05:00:00.500Z"),
        # closed before it was created: a negative age
        raw(4, "r/a", "closed", "Zed", "2026-02-01T00:00:00Z", "2026-01-31T10:48:00Z"),
        # open with a close time: stops ageing
        raw(5, "r/a", "open", "bob", "2026-03-01T00:00:00Z", "2026-03-11T00:00:00Z"),
        # closed without a close time: ages to the clock
        raw(6, "r/a", "closed", None, "2026-12-01T00:00:00Z", None),
        # no creation time: null age, row kept
        raw(7, "r/a", "open", "bob", None, None),
        # another spelling of closed counts as open
        raw(8, "r/a", "CLOSED", "carl", "2026-06-01T00:00:00Z", "2026-06-02T00:00:00Z"),
        # an exact repeat counts twice
        raw(9, "r/a", "open", "dee", "2026-06-01T00:00:00Z", None),
        raw(9, "r/a", "open", "dee", "2026-06-01T00:00:00Z", None),
        raw(10, "r/a", "open", "eve", "2026-06-01T00:00:00Z", None),
        # a repository with nothing closed and no known author
        raw(11, "r/b", "open", None, "2026-06-01T00:00:00Z", None),
        # rows dropped by staging
        raw(12, None, "open", "x", "2026-06-01T00:00:00Z", None),
        (None, "r/a", 13, "t", "open", "x", "2026-06-01T00:00:00Z", None, [], 0, LOADED),
        raw(14, "r/c", None, "x", "2026-06-01T00:00:00Z", None),
    ]


def instant(text):
    if text is None:
        return None
    return _dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def micros(ts):
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    d = ts - epoch
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def half_away(num, den):
    sign = -1 if num < 0 else 1
    return sign * ((2 * abs(num) + den) // (2 * den))


def expected_summary(raw_rows, k=5):
    clock = instant(AS_OF)
    kept = [r for r in raw_rows if r[0] is not None and r[1] is not None and r[4] is not None]
    stats = defaultdict(lambda: [0, 0, []])
    authors = defaultdict(Counter)
    for r in kept:
        created, closed = instant(r[6]), instant(r[7])
        tenths = None
        if created is not None:
            tenths = half_away(micros(closed or clock) - micros(created), 8_640_000_000)
        s = stats[r[1]]
        s[0] += 1
        if r[4] == "closed":
            s[1] += 1
            if tenths is not None:
                s[2].append(tenths)
        if r[5] is not None:
            authors[r[1]][r[5]] += 1
    out = []
    for repo, (total, closed, ages) in stats.items():
        mean = half_away(sum(ages), len(ages)) / 10 if ages else None
        ranked = sorted(authors[repo].items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        top = ", ".join(a for a, _ in ranked) if ranked else None
        out.append((repo, total, total - closed, closed, mean, top))
    return out


@pytest.fixture(scope="module")
def made_up_staged(spark):
    return staging.stage_issues(spark.createDataFrame(made_up_rows(), RAW_SCHEMA), AS_OF)


def test_summary_rules_on_made_up_rows(made_up_staged):
    got = summary.repo_issue_summary(made_up_staged, k=5)
    assert rows(got.collect()) == rows(expected_summary(made_up_rows()))
    by_repo = {r["repo"]: r for r in got.collect()}
    # binary order puts the upper-case login first on a tie
    assert by_repo["r/a"]["top_authors"].startswith("Zed, amy")
    assert by_repo["r/b"]["avg_days_to_close"] is None
    assert by_repo["r/b"]["top_authors"] is None


def test_ages_on_made_up_rows(made_up_staged):
    ages = {r["issue_id"]: r["days_open"] for r in made_up_staged.collect()}
    assert float(ages[1]) == 0.1 and float(ages[2]) == 0.0
    assert float(ages[4]) == -0.6
    assert float(ages[5]) == 10.0
    assert float(ages[6]) == 31.0
    assert ages[7] is None
    assert set(ages) == {1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_report_properties(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    stats = summary_plans.repo_issue_stats(spark, data_dir).collect()
    assert all(r["open_issues"] + r["closed_issues"] == r["total_issues"] for r in stats)
    kpis = report_plans.issue_kpis(spark, data_dir).first()
    weekly = report_plans.weekly_issues(spark, data_dir).orderBy("week_ending").collect()
    by_state = report_plans.issues_by_state(spark, data_dir).collect()
    assert sum(r["issues"] for r in weekly) == kpis["issues"]
    assert sum(r["issues"] for r in by_state) == kpis["issues"]
    weeks = [r["week_ending"] for r in weekly]
    assert all(w.weekday() == 6 for w in weeks)
    assert all((b - a).days == 7 for a, b in zip(weeks, weeks[1:]))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw_rows = spark.read.parquet(os.path.join(sf001, "issue_rows.parquet"))
    one = summary.repo_issue_summary(staging.stage_issues(raw_rows.coalesce(1), AS_OF))
    many = summary.repo_issue_summary(staging.stage_issues(raw_rows.repartition(17), AS_OF))
    assert rows(one.collect()) == rows(many.collect())


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_limit_top_k(spark, sf001):
    staged = summary_plans.staged_issues(spark, sf001)
    ranked = physical(summary.author_ranking(staged, k=5))
    assert "WindowGroupLimit" in ranked
    recent = physical(ingest_plans.recent_issues(spark, sf001))
    assert "WindowGroupLimit" in recent
    for df in [
        summary.repo_issue_summary(staged),
        report.weekly_issues_by_repo(staged),
        ingest_plans.issue_extract(spark, sf001),
        ingest_plans.payload_violations(spark, sf001),
    ]:
        plan = physical(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "Exchange" not in physical(ingest_plans.issue_extract(spark, sf001))


def test_ages_divide_without_rounding(spark):
    """Beyond 2**53 a double no longer holds every whole number."""
    total = (1 << 60) + 5
    got = spark.range(1).select(floor_div(F.lit(total), 7).alias("x")).first()["x"]
    assert got == total // 7


def test_refresh_replaces_and_survives_failure(spark, sf001, tmp_path):
    root = str(tmp_path / "raw")
    _, first = refresh_raw(spark, sf001, root)
    issues_before = rows(read_published(spark, root, ISSUES_TABLE).collect())
    assert first[ISSUES_TABLE] == len(issues_before)
    # A smaller second load replaces the first.
    small = os.path.join(str(tmp_path), "small")
    os.makedirs(small)
    pages = spark.read.parquet(os.path.join(sf001, "issue_pages.parquet"))
    one_repo = pages.select("repo").orderBy("repo").first()["repo"]
    pages.where(F.col("repo") == one_repo).write.parquet(os.path.join(small, "issue_pages.parquet"))
    spark.read.parquet(os.path.join(sf001, "repo_bodies.parquet")).limit(3).write.parquet(
        os.path.join(small, "repo_bodies.parquet")
    )
    _, second = refresh_raw(spark, small, root)
    after = read_published(spark, root, ISSUES_TABLE).collect()
    assert len(after) == second[ISSUES_TABLE] < first[ISSUES_TABLE]
    assert {r["repo"] for r in after} <= {one_repo}
    repos_after = read_published(spark, root, REPOS_TABLE).count()
    # A load that fails while writing publishes nothing; the pair stays as it was.
    broken = os.path.join(str(tmp_path), "broken")
    os.makedirs(broken)
    pages.write.parquet(os.path.join(broken, "issue_pages.parquet"))
    # Made-up repository landings whose status column has the wrong type: the
    # issues table is written first, then reading these fails the load.
    spark.createDataFrame(
        [("x/x", _dt.datetime(2026, 12, 1), "200", "{}")],
        "repo string, fetched_at timestamp, status string, body string",
    ).write.parquet(os.path.join(broken, "repo_bodies.parquet"))
    with pytest.raises(Exception):
        refresh_raw(spark, broken, root)
    assert len(read_published(spark, root, ISSUES_TABLE).collect()) == len(after)
    assert read_published(spark, root, REPOS_TABLE).count() == repos_after
