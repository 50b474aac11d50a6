"""Report jobs: filter choices, filtered rows and the panels built from them."""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from issuelens.operators import report, summary
from issuelens.plans.quality import saved_summary
from issuelens.plans.summary import REPO_ISSUE_SUMMARY_SQL, STG_ISSUES_SQL, staged_issues
from issuelens.session import store_root
from issuelens.sources.snapshots import commit, new_run_id, run_path, write_table

# The selection the report jobs run with.
DEFAULT_FILTER = report.ReportFilter(
    repos=("lumenforge/lumen", "quarrybyte/quarry-cli", "tidewell/tidewell-sdk"),
    states=("open", "closed"),
    start=_dt.date(2024, 1, 1),
    end=_dt.date(2025, 6, 30),
)


def filtered(spark: SparkSession, data_dir: str, flt: report.ReportFilter = DEFAULT_FILTER):
    return report.filter_issues(staged_issues(spark, data_dir), flt)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository choices and the date span, before any filter."""
    return report.filter_options(staged_issues(spark, data_dir))


def filtered_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows passing the default selection."""
    return filtered(spark, data_dir)


def issue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the default selection."""
    return report.issue_kpis(filtered(spark, data_dir))


def issues_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per repository and state of the default selection."""
    return report.issues_by_state(filtered(spark, data_dir))


def weekly_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled weekly counts of the default selection."""
    return report.weekly_issues(filtered(spark, data_dir))


def weekly_issues_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled weekly counts per repository over all staged rows."""
    return report.weekly_issues_by_repo(staged_issues(spark, data_dir))


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest (repository, author) pairs of the default selection."""
    return report.top_contributors(filtered(spark, data_dir), k=10)


def summary_for_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows of the selected repositories, largest first."""
    built = summary.repo_issue_summary(staged_issues(spark, data_dir), k=5)
    return report.summary_for_repos(built, DEFAULT_FILTER.repos)


def summary_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved summary table, unchanged, largest repositories first."""
    return report.ordered_summary(saved_summary(spark, data_dir))


PANELS_SCHEMA = "panel string, row_count bigint"


def refresh_panels(
    spark: SparkSession, data_dir: str, flt: report.ReportFilter = DEFAULT_FILTER
) -> tuple[str, str, dict[str, int]]:
    """Compute every panel of the report in one job and publish them together.

    Raw rows are staged and filtered once: the filtered rows are written to
    the shared folder, and every panel over them reads that copy instead of
    re-deriving it; the panel jobs run concurrently.  The choices panel and the
    summary are computed from the staged rows, so every panel shows the same loads.  Returns the folder, the run id and the
    rows written per table.
    """
    root = f"{store_root(spark, data_dir)}/report"
    staged = staged_issues(spark, data_dir)
    run_id = new_run_id()
    kept = report.filter_issues(staged, flt)
    counts = {"filtered_issues": write_table(root, "filtered_issues", kept, run_id)}
    rows = spark.read.parquet(run_path(root, "filtered_issues", run_id))
    panels = {
        "filter_options": report.filter_options(staged),
        "issue_kpis": report.issue_kpis(rows),
        "issues_by_state": report.issues_by_state(rows),
        "weekly_issues": report.weekly_issues(rows),
        "top_contributors": report.top_contributors(rows, k=10),
        "summary_for_repos": report.summary_for_repos(summary.repo_issue_summary(staged, k=5), flt.repos),
    }
    # The panels are independent jobs over the same small copy, so they are
    # submitted together and the scheduler runs their tasks side by side.
    with ThreadPoolExecutor(max_workers=len(panels)) as pool:
        written = {
            name: pool.submit(write_table, root, name, df, run_id) for name, df in panels.items()
        }
        counts.update({name: job.result() for name, job in written.items()})
    commit(spark, root, run_id, counts)
    return root, run_id, counts


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every report panel at once; one row per published table with its row count."""
    _, _, counts = refresh_panels(spark, data_dir)
    return spark.createDataFrame(sorted(counts.items()), PANELS_SCHEMA)


# DuckDB statements of the same results, built on the staging statement.
FILTERED_ISSUES_SQL = f"""
with stg as ({STG_ISSUES_SQL})
select repo, state, is_closed, author_login, created_at, closed_at, days_open
from stg
where repo in ('lumenforge/lumen', 'quarrybyte/quarry-cli', 'tidewell/tidewell-sdk')
  and state in ('open', 'closed')
  and cast(created_at as date) between date '2024-01-01' and date '2025-06-30'
"""

FILTER_OPTIONS_SQL = f"""
with stg as ({STG_ISSUES_SQL})
select cast(row_number() over (order by repo) as integer) as position, repo,
       (select cast(min(created_at) as date) from stg) as min_date,
       (select cast(max(created_at) as date) from stg) as max_date
from (select distinct repo from stg)
"""

ISSUE_KPIS_SQL = f"""
with f as ({FILTERED_ISSUES_SQL}),
a as (
  select count(distinct repo) as repos, count(*) as issues, count(*) filter (where is_closed) as c,
         sum(cast(days_open * 10 as bigint)) filter (where is_closed) as s,
         count(days_open) filter (where is_closed) as n
  from f
)
select cast(repos as bigint) as repos, cast(issues as bigint) as issues,
       case when n > 0 then cast(s as double) / cast(n * 10 as double) end as avg_days_to_close,
       cast(repos as varchar) as repos_text, format('{{:,}}', issues) as issues_text,
       case when c = 0 then '—' when n = 0 then 'nan'
            else format('{{:.1f}}', cast(s as double) / cast(n * 10 as double)) end as avg_text
from a
"""

ISSUES_BY_STATE_SQL = f"""
with f as ({FILTERED_ISSUES_SQL})
select repo, state, cast(count(*) as bigint) as issues from f group by repo, state
"""

WEEKLY_ISSUES_SQL = f"""
with f as ({FILTERED_ISSUES_SQL}),
w as (
  select cast(created_at as date) + cast(7 - isodow(created_at) as integer) as week_ending,
         count(*) as n
  from f where created_at is not null group by 1
),
spine as (
  select cast(unnest(generate_series(min(week_ending), max(week_ending), interval 7 day)) as date)
         as week_ending
  from w having count(*) > 0
)
select s.week_ending, cast(coalesce(w.n, 0) as bigint) as issues
from spine s left join w on s.week_ending = w.week_ending
"""

WEEKLY_ISSUES_BY_REPO_SQL = f"""
with stg as ({STG_ISSUES_SQL}),
w as (
  select repo, cast(created_at as date) + cast(7 - isodow(created_at) as integer) as week_ending,
         count(*) as n
  from stg where created_at is not null group by 1, 2
),
spine as (
  select repo,
         cast(unnest(generate_series(min(week_ending), max(week_ending), interval 7 day)) as date)
         as week_ending
  from w group by repo
)
select s.repo, s.week_ending, cast(coalesce(w.n, 0) as bigint) as issues
from spine s left join w on s.repo = w.repo and s.week_ending = w.week_ending
"""

TOP_CONTRIBUTORS_SQL = f"""
with f as ({FILTERED_ISSUES_SQL}),
c as (
  select repo, author_login, cast(count(*) as bigint) as issues_opened
  from f where author_login is not null group by repo, author_login
)
select cast(row_number() over (order by issues_opened desc, repo, author_login) as integer)
         as position, repo, author_login, issues_opened
from c order by issues_opened desc, repo, author_login limit 10
"""


SUMMARY_FOR_REPOS_SQL = f"""
with s as ({REPO_ISSUE_SUMMARY_SQL})
select cast(row_number() over (order by total_issues desc, repo) as integer) as position, *
from s
where repo in ('lumenforge/lumen', 'quarrybyte/quarry-cli', 'tidewell/tidewell-sdk')
"""

SUMMARY_READ_SQL = f"""
with s as ({REPO_ISSUE_SUMMARY_SQL})
select cast(row_number() over (order by total_issues desc, repo) as integer) as position, *
from s
"""
