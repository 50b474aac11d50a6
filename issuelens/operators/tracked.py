"""Configured repository lists: comma-separated text to ordered entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space at either end of an entry: Java's Unicode-aware \s plus
# the four ASCII information separators, the set Python's str.strip removes.
EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def list_entries(text: Column) -> Column:
    """Entries of a comma-separated list: split, stripped, blanks dropped, order and repeats kept."""
    parts = F.transform(F.split(text, ","), lambda x: F.regexp_replace(x, EDGE_SPACE, ""))
    return F.filter(parts, lambda x: F.length(x) > 0)


def issues_path(repo: Column) -> Column:
    """Request path of a repository's issue list."""
    return F.concat(F.lit("/repos/"), repo, F.lit("/issues"))


def tracked_entries(lists: DataFrame) -> DataFrame:
    """One row per kept entry of every list: ``list_id, position, repo, issues_path``.

    ``position`` counts kept entries from 1.  An empty or all-blank list
    gives no rows; there is no fallback list.
    """
    return lists.select(
        "list_id", F.posexplode(list_entries(F.col("repo_list"))).alias("pos", "repo")
    ).select(
        "list_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "repo",
        issues_path(F.col("repo")).alias("issues_path"),
    )
