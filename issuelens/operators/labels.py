"""Nested label lists as a child table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_rows(issues: DataFrame) -> DataFrame:
    """One row per label of every issue row: ``repo, issue_id, position, label``.

    Positions count from 0 in tracker order; names are kept exactly, so
    ``bug`` and ``Bug`` stay apart.  Rows with no labels give no rows and
    repeated issue rows each contribute.  A narrow map-side operation: no
    shuffle, so a hot repository costs no more than its rows.
    """
    return issues.select(
        "repo",
        F.col("id").alias("issue_id"),
        F.posexplode("labels").alias("pos", "label"),
    ).select("repo", "issue_id", F.col("pos").cast("int").alias("position"), "label")
