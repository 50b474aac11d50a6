"""Jobs on how issues develop over time, from all loads of the raw issue table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuelens.operators import activity, history, merge, staging
from issuelens.plans.current import CURRENT_ISSUES_SQL
from issuelens.plans.summary import AS_OF, STG_ISSUES_SQL, staged_issues
from issuelens.session import use_utc
from issuelens.sources.tables import read_table


def _staged_current_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return staging.stage_issues(merge.current_issues(read_table(spark, data_dir, "issue_rows")), AS_OF)


def issue_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each issue was open, closed or reopened."""
    use_utc(spark)
    return history.state_history(read_table(spark, data_dir, "issue_rows"))


def weekly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues opened, closed and still open at the end of every week, per repository."""
    return activity.weekly_backlog(_staged_current_issues(spark, data_dir))


def close_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated share of a repository's issues still open after a given age."""
    return activity.close_time_curve(_staged_current_issues(spark, data_dir))


def contributor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many authors of each month's newcomers open issues in later months."""
    return activity.contributor_cohorts(staged_issues(spark, data_dir))


# DuckDB statements of the same results over a view named issue_rows.
ISSUE_STATE_HISTORY_SQL = """
with per_load as (
  select repo, id, state, cast(loaded_at as timestamptz) at time zone 'UTC' as loaded
  from issue_rows where repo is not null and id is not null
  qualify row_number() over (
    partition by repo, id, loaded
    order by comments desc nulls last, closed_at desc nulls last, state asc nulls last) = 1
),
marked as (
  select *, row_number() over w = 1 or state is distinct from lag(state) over w as begins
  from per_load window w as (partition by repo, id order by loaded)
),
runs as (
  select *, count(*) filter (begins) over (partition by repo, id order by loaded) as run from marked
),
periods as (
  select repo, id, run, any_value(state) as state, min(loaded) as valid_from, count(*) as loads
  from runs group by repo, id, run
)
select repo, id as issue_id, state, valid_from,
       lead(valid_from) over (partition by repo, id order by run) as valid_to, loads
from periods
"""

_STAGED_CURRENT_SQL = STG_ISSUES_SQL.replace("from issue_rows", f"from ({CURRENT_ISSUES_SQL})")

WEEKLY_BACKLOG_SQL = f"""
with issues as (
  select repo, cast(created_at as date) as opened,
         cast(greatest(created_at, closed_at) as date) as closed, closed_at is null as stays
  from ({_STAGED_CURRENT_SQL}) where created_at is not null
),
weeks as (
  select repo, opened + cast(7 - isodow(opened) as integer) as opened,
         case when not stays then closed + cast(7 - isodow(closed) as integer) end as closed
  from issues
),
spans as (
  select repo, cast(unnest(generate_series(min(opened), max(greatest(opened, closed)), interval 7 day)) as date)
         as week_ending
  from weeks group by repo
)
select s.repo, s.week_ending, count_if(w.opened = s.week_ending) as opened,
       count_if(w.closed is not distinct from s.week_ending) as closed,
       count_if(w.opened <= s.week_ending and (w.closed is null or w.closed > s.week_ending)) as open_issues
from spans s join weeks w on s.repo = w.repo group by s.repo, s.week_ending
"""

CONTRIBUTOR_COHORTS_SQL = f"""
with opened as (
  select distinct repo, author_login, date_trunc('month', created_at) as month
  from ({STG_ISSUES_SQL}) where author_login is not null and created_at is not null
),
placed as (select *, min(month) over (partition by repo, author_login) as cohort from opened)
select repo, cast(cohort as date) as cohort_month,
       cast(date_diff('month', cohort, month) as integer) as months_later, count(*) as authors
from placed group by all
"""
