"""Current-state tables: the latest row of every issue and repository across loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuelens.operators import merge, profile, staging, summary
from issuelens.plans.summary import AS_OF, REPO_ISSUE_SUMMARY_SQL
from issuelens.session import store_root, use_utc
from issuelens.sources.buckets import BucketTable
from issuelens.sources.tables import read_table


def current_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new loads of ``issue_rows`` into the current-issues table, keyed by (repo, id)."""
    use_utc(spark)
    table = BucketTable(spark, store_root(spark, data_dir), "merged_issues", merge.ISSUE_KEY)
    return table.merge_loads(read_table(spark, data_dir, "issue_rows"), "loaded_at", merge.current_issues)


def current_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new loads of ``repo_rows`` into the current-repositories table, keyed by id."""
    use_utc(spark)
    table = BucketTable(spark, store_root(spark, data_dir), "merged_repos", merge.REPO_KEY)
    return table.merge_loads(read_table(spark, data_dir, "repo_rows"), "loaded_at", merge.current_repos)


def current_issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repository summary over the current row of each issue."""
    staged = staging.stage_issues(current_issues(spark, data_dir), AS_OF)
    return summary.repo_issue_summary(staged, k=5)


def repo_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue summary per repository with its current stars, forks and language."""
    use_utc(spark)
    staged = staging.stage_issues(read_table(spark, data_dir, "issue_rows"), AS_OF)
    return profile.repo_profile(
        summary.repo_issue_summary(staged, k=5), current_repos(spark, data_dir)
    )


# DuckDB statements of the same results over views named issue_rows and repo_rows.
CURRENT_ISSUES_SQL = """
select id, repo, number, title, state, author_login, created_at, closed_at, labels, comments, loaded_at
from issue_rows
where id is not null and repo is not null
qualify row_number() over (
  partition by repo, id
  order by cast(loaded_at as timestamptz) desc nulls last, comments desc nulls last,
           closed_at desc nulls last, state asc nulls last, title asc nulls last,
           cast(created_at as timestamptz) asc nulls last) = 1
"""

CURRENT_REPOS_SQL = """
select id, name, full_name, stars, forks, language, open_issues_count, created_at, loaded_at
from repo_rows
where id is not null
qualify row_number() over (
  partition by id
  order by cast(loaded_at as timestamptz) desc nulls last, stars desc nulls last,
           forks desc nulls last, full_name asc nulls last) = 1
"""

REPO_PROFILE_SQL = f"""
with s as ({REPO_ISSUE_SUMMARY_SQL}),
r as ({CURRENT_REPOS_SQL}),
by_name as (
  select * from r where full_name is not null
  qualify row_number() over (partition by full_name order by id desc) = 1
)
select s.repo, s.total_issues, s.closed_issues, s.avg_days_to_close,
       b.stars, b.forks, b.language, b.open_issues_count
from s left join by_name b on s.repo = b.full_name
"""
