"""Small normalising jobs: tracked repository lists and issue labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuelens.operators import labels, tracked
from issuelens.sources.tables import read_declared, read_table

TRACKED_LISTS_SCHEMA = "list_id bigint, repo_list string, set_at timestamp"


def tracked_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every configured list parsed into ordered entries with request paths."""
    return tracked.tracked_entries(
        read_declared(spark, data_dir, "tracked_lists", TRACKED_LISTS_SCHEMA)
    )


def issue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label lists of the raw issue rows as a child table."""
    return labels.label_rows(read_table(spark, data_dir, "issue_rows"))


# Unicode white space for DuckDB's regular expressions: the same set as EDGE_SPACE.
_DUCK_SPACE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"

# DuckDB statement of the parsed lists over a view named tracked_lists.
TRACKED_REPOS_SQL = f"""
with parts as (select list_id, string_split(repo_list, ',') as xs from tracked_lists),
items as (select list_id, unnest(range(len(xs))) as k, unnest(xs) as entry from parts),
kept as (
  select list_id, k,
         regexp_replace(entry, '^{_DUCK_SPACE}+|{_DUCK_SPACE}+$', '', 'g') as repo
  from items
)
select list_id, cast(row_number() over (partition by list_id order by k) as integer) as position,
       repo, '/repos/' || repo || '/issues' as issues_path
from kept where repo <> ''
"""

# DuckDB statement of the same child table over a view named issue_rows.
ISSUE_LABELS_SQL = """
select repo, id as issue_id, cast(unnest(range(len(labels))) as integer) as position,
       unnest(labels) as label
from issue_rows
"""
