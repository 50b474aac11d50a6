"""Check jobs and the model build: staging view, saved summary, then the eight checks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from issuelens.operators import quality, staging, summary
from issuelens.plans.summary import (
    AS_OF,
    REPO_ISSUE_SUMMARY_SQL,
    STG_ISSUES_SQL,
    staged_issues,
)
from issuelens.session import store_root, use_utc
from issuelens.sources.snapshots import (
    commit,
    has_published,
    new_run_id,
    read_published,
    run_path,
    write_table,
)
from issuelens.sources.tables import read_table

RAW_VIEW = "raw_issues"
STAGING_VIEW = "stg_issues"
SUMMARY_TABLE = "repo_issue_summary"
REPORT_TABLE = "quality_report"
CHECKED_SUMMARY = "checked_summary"


def run_checks(spark: SparkSession, root: str, staged: DataFrame, built: DataFrame) -> DataFrame:
    """Run the eight checks, keep every check's violation rows and write the report.

    Failures are counted while the violation rows are written, so each check
    is evaluated once.  A failing check never stops the others.
    """
    run_id = new_run_id()
    checks = quality.standard_checks(staged, built)
    # Independent jobs: submitted together, their tasks share the cluster.
    with ThreadPoolExecutor(max_workers=len(checks)) as pool:
        written = {
            name: pool.submit(write_table, root, f"violations_{name}", rows, run_id)
            for name, rows in checks.items()
        }
        failures = {name: job.result() for name, job in written.items()}
    report = spark.createDataFrame(quality.report_rows(failures), quality.REPORT_SCHEMA)
    counts = {f"violations_{name}": n for name, n in failures.items()}
    counts[REPORT_TABLE] = write_table(root, REPORT_TABLE, report.coalesce(1), run_id)
    commit(spark, root, run_id, counts)
    return spark.read.parquet(run_path(root, REPORT_TABLE, run_id))


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw table, define the staging view, save the summary, then check both.

    The staging view is evaluated on each read; the summary is frozen when
    saved and replaces the previous one.  Check failures are reported and do
    not undo the build.  Returns the saved summary as read back.
    """
    use_utc(spark)
    root = store_root(spark, data_dir)
    read_table(spark, data_dir, "issue_rows").createOrReplaceTempView(RAW_VIEW)
    staging.stage_issues(spark.table(RAW_VIEW), AS_OF).createOrReplaceTempView(STAGING_VIEW)
    staged = spark.table(STAGING_VIEW)
    run_id = new_run_id()
    n = write_table(root, SUMMARY_TABLE, summary.repo_issue_summary(staged, k=5), run_id)
    commit(spark, root, run_id, {SUMMARY_TABLE: n})
    saved = spark.read.parquet(run_path(root, SUMMARY_TABLE, run_id))
    run_checks(spark, root, staged, saved)
    return saved


def saved_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary table the model build saved, building it first if it was never saved."""
    root = store_root(spark, data_dir)
    if not has_published(spark, root, SUMMARY_TABLE):
        model_build(spark, data_dir)
    return read_published(spark, root, SUMMARY_TABLE)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the required columns of the raw rows, the staged rows and the summary."""
    raw = read_table(spark, data_dir, "issue_rows")
    staged = staged_issues(spark, data_dir)
    built = summary.repo_issue_summary(staged, k=5)
    return (
        quality.null_counts(raw, "issue_rows", ["id", "repo", "state"])
        .unionByName(quality.null_counts(staged, "stg_issues", ["issue_id", "repo", "state"]))
        .unionByName(quality.null_counts(built, "repo_issue_summary", ["repo", "total_issues"]))
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged states other than ``open`` and ``closed``, with their counts."""
    return quality.accepted_values(staged_issues(spark, data_dir), "state", quality.ACCEPTED_STATES)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository ids found on more than one raw repository row."""
    return quality.unique(read_table(spark, data_dir, "repo_rows"), "id")


def check_issue_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """(repo, issue_id) pairs on more than one staged row."""
    return quality.issue_unique_per_repo(staged_issues(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures and pass or fail of the eight checks, written with their violation rows.

    The summary is written once and its three checks read the stored copy,
    rather than each rebuilding it from the raw rows.
    """
    root = store_root(spark, data_dir)
    staged = staged_issues(spark, data_dir)
    run_id = new_run_id()
    n = write_table(root, CHECKED_SUMMARY, summary.repo_issue_summary(staged, k=5), run_id)
    commit(spark, root, run_id, {CHECKED_SUMMARY: n})
    checked = spark.read.parquet(run_path(root, CHECKED_SUMMARY, run_id))
    return run_checks(spark, root, staged, checked)


# DuckDB statements of the same results over a view named issue_rows (and repo_rows).
CHECK_NOT_NULL_SQL = f"""
with stg as ({STG_ISSUES_SQL}), s as ({REPO_ISSUE_SUMMARY_SQL})
select 'issue_rows' as model_name, 'id' as column_name, cast(count(*) filter (where id is null) as bigint) as failures from issue_rows
union all select 'issue_rows', 'repo', count(*) filter (where repo is null) from issue_rows
union all select 'issue_rows', 'state', count(*) filter (where state is null) from issue_rows
union all select 'stg_issues', 'issue_id', count(*) filter (where issue_id is null) from stg
union all select 'stg_issues', 'repo', count(*) filter (where repo is null) from stg
union all select 'stg_issues', 'state', count(*) filter (where state is null) from stg
union all select 'repo_issue_summary', 'repo', count(*) filter (where repo is null) from s
union all select 'repo_issue_summary', 'total_issues', count(*) filter (where total_issues is null) from s
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
with stg as ({STG_ISSUES_SQL})
select state as value, cast(count(*) as bigint) as n
from stg where state is not null and state not in ('open', 'closed') group by state
"""

CHECK_UNIQUE_SQL = """
select cast(id as varchar) as value, cast(count(*) as bigint) as n
from repo_rows where id is not null group by id having count(*) > 1
"""

CHECK_ISSUE_UNIQUE_SQL = f"""
with stg as ({STG_ISSUES_SQL})
select repo, issue_id, cast(count(*) as bigint) as occurrences
from stg group by repo, issue_id having count(*) > 1
"""

QUALITY_REPORT_SQL = f"""
with stg as ({STG_ISSUES_SQL}), s as ({REPO_ISSUE_SUMMARY_SQL}),
f as (
  select 'not_null_stg_issues_issue_id' as check_name, (select count(*) from stg where issue_id is null) as failures
  union all select 'not_null_stg_issues_repo', (select count(*) from stg where repo is null)
  union all select 'not_null_stg_issues_state', (select count(*) from stg where state is null)
  union all select 'accepted_values_stg_issues_state',
    (select count(distinct state) from stg where state is not null and state not in ('open', 'closed'))
  union all select 'not_null_repo_issue_summary_repo', (select count(*) from s where repo is null)
  union all select 'unique_repo_issue_summary_repo',
    (select count(*) from (select repo from s where repo is not null group by repo having count(*) > 1))
  union all select 'not_null_repo_issue_summary_total_issues', (select count(*) from s where total_issues is null)
  union all select 'assert_issue_unique_per_repo',
    (select count(*) from (select 1 from stg group by repo, issue_id having count(*) > 1))
)
select check_name, cast(failures as bigint) as failures, failures = 0 as passed from f
"""
