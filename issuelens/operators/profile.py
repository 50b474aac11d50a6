"""Repository profile: the issue summary beside the current repository snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelens.operators.merge import latest_per_key

PROFILE_COLUMNS = [
    "repo", "total_issues", "closed_issues", "avg_days_to_close", "stars", "forks",
    "language", "open_issues_count",
]


def repo_profile(summary: DataFrame, current_repos: DataFrame) -> DataFrame:
    """Left join of summary rows to current repositories on ``repo = full_name``.

    Names match exactly.  When several current repositories share a full
    name, the one with the largest id is used.  Both sides hold at most one
    row per repository, so the join never multiplies rows.
    """
    by_name = latest_per_key(
        current_repos,
        ["full_name"],
        [F.col("id").desc()],
        ["full_name", "stars", "forks", "language", "open_issues_count"],
    ).withColumnRenamed("full_name", "repo")
    return summary.join(by_name, "repo", "left").select(PROFILE_COLUMNS)
