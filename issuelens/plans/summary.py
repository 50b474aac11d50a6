"""Staging and summary jobs over the raw issue table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuelens.operators import staging, summary
from issuelens.session import store_root, use_utc
from issuelens.sources.snapshots import save_table
from issuelens.sources.tables import read_table

# Fixed clock for ages, so that results do not drift with the day they run.
AS_OF = "2027-01-01T00:00:00Z"


def staged_issues(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    use_utc(spark)
    return staging.stage_issues(read_table(spark, data_dir, "issue_rows"), as_of)


def stg_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staging rows of ``issue_rows``."""
    return staged_issues(spark, data_dir)


def repo_issue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean days to close per repository."""
    return summary.repo_issue_stats(staged_issues(spark, data_dir))


def author_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five authors per repository."""
    return summary.author_ranking(staged_issues(spark, data_dir), k=5)


def repo_issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repository summary, saved as a table and read back."""
    built = summary.repo_issue_summary(staged_issues(spark, data_dir), k=5)
    return save_table(spark, f"{store_root(spark, data_dir)}/tables", "repo_issue_summary", built)


# DuckDB statements stating the same results over a view named issue_rows.
STG_ISSUES_SQL = """
with typed as (
  select *, cast(created_at as timestamptz) as c_ts, cast(closed_at as timestamptz) as x_ts
  from issue_rows
  where id is not null and repo is not null and state is not null
), aged as (
  select *, epoch_us(coalesce(x_ts, timestamptz '2027-01-01 00:00:00+00')) - epoch_us(c_ts) as us
  from typed
)
select id as issue_id, repo, number as issue_number, title, state, state = 'closed' as is_closed,
       author_login, c_ts at time zone 'UTC' as created_at, x_ts at time zone 'UTC' as closed_at,
       cast(cast(sign(us) * ((abs(us) + 4320000000) // 8640000000) as decimal(13,1)) * 0.1
            as decimal(12,1)) as days_open,
       comments, cast(loaded_at as timestamptz) at time zone 'UTC' as loaded_at
from aged
"""

REPO_ISSUE_STATS_SQL = f"""
with stg as ({STG_ISSUES_SQL}),
agg as (
  select repo, count(*) as total, count(*) filter (where is_closed) as closed,
         sum(cast(days_open * 10 as bigint)) filter (where is_closed) as s,
         count(days_open) filter (where is_closed) as n
  from stg group by repo
)
select repo, cast(total as bigint) as total_issues, cast(total - closed as bigint) as open_issues,
       cast(closed as bigint) as closed_issues,
       cast(cast(case when n > 0 then sign(s) * ((2 * abs(s) + n) // (2 * n)) end as decimal(13,1))
            * 0.1 as decimal(12,1)) as avg_days_to_close
from agg
"""

AUTHOR_RANKING_SQL = f"""
with stg as ({STG_ISSUES_SQL}),
counted as (
  select repo, author_login, cast(count(*) as bigint) as issues_opened
  from stg where author_login is not null group by repo, author_login
), ranked as (
  select *, cast(row_number() over (partition by repo order by issues_opened desc, author_login)
                 as integer) as author_rank
  from counted
)
select repo, author_login, issues_opened, author_rank from ranked where author_rank <= 5
"""

REPO_ISSUE_SUMMARY_SQL = f"""
with stats as ({REPO_ISSUE_STATS_SQL}),
ranked as ({AUTHOR_RANKING_SQL}),
authors as (
  select repo, string_agg(author_login, ', ' order by author_rank) as top_authors
  from ranked group by repo
)
select s.repo, s.total_issues, s.open_issues, s.closed_issues, s.avg_days_to_close, a.top_authors
from stats s left join authors a on s.repo = a.repo
"""
