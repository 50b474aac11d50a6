"""Jobs for maintainers and for those who run the ingest: forecasts, search, and what landed responses lack or hold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.functions.time import instant
from issuelens.operators import forecast, gaps, payload_schema as fields, search
from issuelens.plans.current import CURRENT_ISSUES_SQL, current_issues
from issuelens.session import use_utc
from issuelens.sources.tables import read_table

LAST_KNOWN_WEEK = dt.date(2026, 8, 30)
SEARCHES = ["memory leak after upgrade", "Überprüfung CSV", "ОШИБКА", "crash-crash", "nosuchword"]


def issue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """New issues to expect per repository in each of the 13 weeks after the last known one."""
    issues = current_issues(spark, data_dir).select("repo", instant("created_at").alias("created_at"))
    return forecast.issue_forecast(issues, LAST_KNOWN_WEEK)


def issue_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matching issue titles for each search."""
    return search.search_titles(current_issues(spark, data_dir), SEARCHES, k=10)


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of issue and pull-request numbers that were never landed, for a fetch of just those."""
    return gaps.missing_numbers(read_table(spark, data_dir, "issue_pages"))


def payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and value types of the tracker's responses, to notice when their format changes."""
    use_utc(spark)
    issues = read_table(spark, data_dir, "issue_pages")
    repos = read_table(spark, data_dir, "repo_bodies")
    return fields.payload_schema(issues, "issues", ["run_id", "page", "fetched_at"], listed=True).unionByName(
        fields.payload_schema(repos, "repos", ["repo", "fetched_at"], listed=False)
    )


# DuckDB statements of the same results over views named issue_rows and issue_pages.
BACKFILL_PLAN_SQL = """
with bodies as (
  select repo, case when json_valid(body) then cast(body as json) end as body
  from issue_pages where status = 200 and repo is not null
),
items as (
  select repo, unnest(from_json(body, '["json"]')) as item
  from bodies where json_type(body) = 'ARRAY'
),
landed as (
  select distinct repo, cast(item ->> 'number' as bigint) as number
  from items where json_type(item, '$.number') = 'UBIGINT' and item ->> 'number' <> '0'
),
steps as (
  select repo, number, coalesce(lag(number) over (partition by repo order by number), 0) as before from landed
)
select repo, before + 1 as first_number, number - 1 as last_number, number - before - 1 as missing
from steps where number - before > 1
"""

_QUERIES_SQL = ", ".join(f"('{q}')" for q in SEARCHES)

ISSUE_SEARCH_SQL = f"""
with titles as (
  select repo, id, title, regexp_extract_all(lower(coalesce(title, '')), '[\\p{{L}}\\p{{Nd}}]+') as terms
  from ({CURRENT_ISSUES_SQL})
),
totals as (select count(*) as n_all, avg(len(terms)) as mean_length from titles),
query_terms as (
  select distinct query, unnest(regexp_extract_all(lower(query), '[\\p{{L}}\\p{{Nd}}]+')) as term
  from (values {_QUERIES_SQL}) q(query)
),
found as (
  select repo, id, title, len(terms) as length, term, count(*) as f
  from (select *, unnest(terms) as term from titles) group by all
),
weights as (
  select term, ln(1 + (n_all - count(*) + 0.5) / (count(*) + 0.5)) as weight
  from found, totals group by term, n_all
),
scored as (
  select query, repo, id, title,
         round(sum(weight * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) as score
  from query_terms join found using (term) join weights using (term), totals
  group by query, repo, id, title
)
select query, cast(row_number() over best as integer) as position, repo, id as issue_id, title, score
from scored window best as (partition by query order by score desc, repo, id)
qualify row_number() over best <= 10
"""
