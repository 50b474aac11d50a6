"""Load bookkeeping over the raw tables: rows per load, and the repository-name link."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuelens.operators import loads
from issuelens.session import use_utc
from issuelens.sources.tables import read_table


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table and load stamp of the raw issue and repository tables."""
    use_utc(spark)
    return loads.rows_per_load(
        {
            "issues": read_table(spark, data_dir, "issue_rows"),
            "repos": read_table(spark, data_dir, "repo_rows"),
        }
    )


def repo_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository names found only among issues or only among repository rows."""
    return loads.unlinked_names(
        read_table(spark, data_dir, "issue_rows"), read_table(spark, data_dir, "repo_rows")
    )


LOAD_REPORT_SQL = """
select 'issues' as table_name, cast(loaded_at as timestamptz) at time zone 'UTC' as loaded_at,
       cast(count(*) as bigint) as row_count
from issue_rows group by 2
union all
select 'repos', cast(loaded_at as timestamptz) at time zone 'UTC', cast(count(*) as bigint)
from repo_rows group by 2
"""

REPO_LINK_CHECK_SQL = """
with i as (select repo as name, count(*) as n from issue_rows where repo is not null group by repo),
r as (select distinct full_name as name from repo_rows where full_name is not null)
select coalesce(i.name, r.name) as name,
       case when r.name is null then 'issues_only' else 'repos_only' end as side,
       cast(coalesce(i.n, 0) as bigint) as issue_rows
from i full outer join r on i.name = r.name
where i.name is null or r.name is null
"""
