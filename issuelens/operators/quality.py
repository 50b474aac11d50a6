"""Data-quality checks.

A check is a DataFrame of violating rows: no rows means it passes.  Checks
are plain filters and grouped counts, so their predicates reach the Parquet
scan together with the staging filters, and grouped checks combine map-side
before they shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The two states staged issues are expected to carry.
ACCEPTED_STATES = ("open", "closed")


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.where(F.col(column).isNull())


def null_counts(df: DataFrame, model_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: how many rows of ``df`` hold a null there, in a single pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns]
    )
    return agg.select(F.inline(pairs)).select(
        F.lit(model_name).alias("model_name"), "column_name", F.col("failures").cast("long")
    )


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Each non-null value outside ``values``, with its row count.  Nulls pass."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value of ``column`` found on more than one row, as text, with its count."""
    c = F.col(column)
    return (
        df.where(c.isNotNull())
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def repeated_keys(df: DataFrame, keys: Sequence[str], name: str = "occurrences") -> DataFrame:
    """Key combinations held by more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def issue_unique_per_repo(staged: DataFrame) -> DataFrame:
    """(repo, issue_id) pairs on more than one staged row; one id in two repositories passes."""
    return repeated_keys(staged, ["repo", "issue_id"])


def standard_checks(staged: DataFrame, summary: DataFrame) -> dict[str, DataFrame]:
    """The eight checks guarding the staged issues and the summary, by name."""
    return {
        "not_null_stg_issues_issue_id": not_null(staged, "issue_id"),
        "not_null_stg_issues_repo": not_null(staged, "repo"),
        "not_null_stg_issues_state": not_null(staged, "state"),
        "accepted_values_stg_issues_state": accepted_values(staged, "state", ACCEPTED_STATES),
        "not_null_repo_issue_summary_repo": not_null(summary, "repo"),
        "unique_repo_issue_summary_repo": unique(summary, "repo"),
        "not_null_repo_issue_summary_total_issues": not_null(summary, "total_issues"),
        "assert_issue_unique_per_repo": issue_unique_per_repo(staged),
    }


def report_rows(failures: dict[str, int]) -> list[tuple[str, int, bool]]:
    """``(check_name, failures, passed)`` for counted checks."""
    return [(name, int(n), int(n) == 0) for name, n in failures.items()]


REPORT_SCHEMA = "check_name string, failures long, passed boolean"
