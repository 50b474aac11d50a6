"""Staging: one typed row per raw issue row.

Raw rows come from the snapshot loader with texts for instants.  Staging
renames the keys, types the instants, flags closed issues and computes the
age in days.  Rows without an id, a repository or a state are dropped; every
other row is kept, repeats included, because repeats are something the
quality checks report rather than hide.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuelens.functions.time import age_tenths, as_of_column, instant, tenths_to_days

STAGED_COLUMNS = [
    "issue_id", "repo", "issue_number", "title", "state", "is_closed", "author_login",
    "created_at", "closed_at", "days_open", "comments", "loaded_at",
]

# Columns the report reads from the staged rows.
REPORT_COLUMNS = [
    "repo", "state", "is_closed", "author_login", "created_at", "closed_at", "days_open",
]


def is_closed(state: Column) -> Column:
    """Exact, case-sensitive test: only the text ``closed`` counts."""
    return state == F.lit("closed")


def stage_issues(
    raw: DataFrame, as_of: str | _dt.datetime | Column | None = None
) -> DataFrame:
    """Stage raw issue rows.

    ``days_open`` runs from ``created_at`` to ``closed_at``, or to ``as_of``
    while ``closed_at`` is null, whatever the state says.  It is rounded to one
    place, halves away from zero, may be negative and is null without a
    creation time.  ``as_of`` defaults to the query's current time.
    """
    clock = as_of_column(as_of)
    created = instant("created_at")
    closed = instant("closed_at")
    return (
        raw.where(
            F.col("id").isNotNull() & F.col("repo").isNotNull() & F.col("state").isNotNull()
        )
        .select(
            F.col("id").alias("issue_id"),
            F.col("repo"),
            F.col("number").alias("issue_number"),
            F.col("title"),
            F.col("state"),
            is_closed(F.col("state")).alias("is_closed"),
            F.col("author_login"),
            created.alias("created_at"),
            closed.alias("closed_at"),
            tenths_to_days(age_tenths(created, F.coalesce(closed, clock))).alias("days_open"),
            F.col("comments"),
            instant("loaded_at").alias("loaded_at"),
        )
    )
