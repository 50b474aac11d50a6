"""Panels of the filtered issue report.

The report works on staged rows.  Its filters (repositories, states and a
creation-date range) are pushed into one filtered DataFrame; each panel is a
small aggregate of it, so issue rows never reach the driver.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelens.functions.time import days_to_tenths, utc_date
from issuelens.operators.staging import REPORT_COLUMNS
from issuelens.session import shared_dir

# The two states the report lets a reader choose from.
REPORT_STATES = ("open", "closed")
EM_DASH = "—"


@dataclass(frozen=True)
class ReportFilter:
    """The report's selection.  ``None`` means the default choice; ``[]`` selects nothing.

    Both dates must be given for the range to apply; with only one, the
    range falls back to the full span of the data, which every row with a
    creation time passes.
    """

    repos: Sequence[str] | None = None
    states: Sequence[str] | None = REPORT_STATES
    start: _dt.date | None = None
    end: _dt.date | None = None


def numbered_small(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Number the rows of a result already cut to a top-k, from 1 in the given order."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


# Bits of monotonically_increasing_id that hold the row index within a task.
_ROW_BITS = 33


def numbered(
    df: DataFrame,
    *order: Column,
    name: str = "position",
    totals: Sequence[tuple[str, str, str]] = (),
) -> DataFrame:
    """Number rows from 1 in the given order without gathering them in one task.

    A range-partitioned sort spreads the ordered rows over tasks; each task's
    row count (one row per task, so bounded by the task count) gives its
    offset, which is broadcast back by task id.  ``totals`` adds whole-input
    aggregates the same way, as ``(output, "min" | "max", column)``.  The sorted
    rows are stored once: a second sort may deal them out to tasks differently, and
    counts and rows would no longer belong together.
    """
    shared_dir(df.sparkSession)  # where checkpoints go
    ordered = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_task"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint()
    pick = {"min": F.min, "max": F.max}
    per_task = ordered.groupBy("_task").agg(
        F.count(F.lit(1)).alias("_n"),
        *[pick[how](c).alias(out) for out, how, c in totals],
    )
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = per_task.select(
        "_task",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[pick[how](out).over(everything).alias(out) for out, how, _ in totals],
    )
    local = F.col("_mid") - F.shiftleft(F.col("_task").cast("long"), _ROW_BITS)
    return (
        ordered.join(F.broadcast(offsets), "_task")
        .withColumn(name, (F.col("_offset") + local + 1).cast("int"))
        .drop("_task", "_mid", "_offset")
    )


def membership(c: Column, values: Sequence[str] | None) -> Column:
    if values is None:
        return F.lit(True)
    if len(values) == 0:
        return F.lit(False)
    return c.isin(list(values))


def filter_issues(staged: DataFrame, flt: ReportFilter) -> DataFrame:
    """The staged rows that pass the report's filters, with the seven report columns."""
    created = F.col("created_at")
    if flt.start is not None and flt.end is not None:
        in_range = utc_date(created).between(F.lit(flt.start), F.lit(flt.end))
    else:
        in_range = created.isNotNull()
    cond = membership(F.col("repo"), flt.repos) & membership(F.col("state"), flt.states) & in_range
    return staged.where(cond).select(REPORT_COLUMNS)


def filter_options(staged: DataFrame) -> DataFrame:
    """Every repository in code-point order, with the overall first and last creation dates."""
    per_repo = staged.groupBy("repo").agg(
        F.min("created_at").alias("first_ts"), F.max("created_at").alias("last_ts")
    )
    numbered_repos = numbered(
        per_repo,
        F.col("repo").asc(),
        totals=[("min_ts", "min", "first_ts"), ("max_ts", "max", "last_ts")],
    )
    return numbered_repos.select(
        F.col("position"),
        "repo",
        utc_date(F.col("min_ts")).alias("min_date"),
        utc_date(F.col("max_ts")).alias("max_date"),
    )


def _one_place_text(x: Column) -> Column:
    return F.regexp_replace(F.format_number(x, 1), ",", "")


def issue_kpis(filtered: DataFrame) -> DataFrame:
    """One row of headline figures and their display text.

    The mean is weighted by row and left unrounded; its text rounds the
    binary value to one place as a display would, so 0.25 shows as ``0.2``.
    """
    closed_tenths = F.when(F.col("is_closed"), days_to_tenths(F.col("days_open")))
    agg = filtered.agg(
        F.count_distinct("repo").alias("repos"),
        F.count(F.lit(1)).alias("issues"),
        F.count_if(F.col("is_closed")).alias("closed_rows"),
        F.sum(closed_tenths).alias("tenths"),
        F.count(closed_tenths).alias("aged"),
    )
    mean = F.when(F.col("aged") > 0, F.col("tenths") / (F.col("aged") * F.lit(10.0)))
    return agg.select(
        F.col("repos").cast("long").alias("repos"),
        F.col("issues").cast("long").alias("issues"),
        mean.alias("avg_days_to_close"),
        F.col("repos").cast("string").alias("repos_text"),
        F.format_number(F.col("issues"), 0).alias("issues_text"),
        F.when(F.col("closed_rows") == 0, F.lit(EM_DASH))
        .when(F.col("aged") == 0, F.lit("nan"))
        .otherwise(_one_place_text(mean))
        .alias("avg_text"),
    )


def issues_by_state(filtered: DataFrame) -> DataFrame:
    """Rows per (repository, state) pair that occurs."""
    return filtered.groupBy("repo", "state").agg(F.count(F.lit(1)).alias("issues"))


def week_ending(ts: Column) -> Column:
    """The Sunday closing the Monday-to-Sunday UTC week of an instant."""
    return F.next_day(F.date_sub(utc_date(ts), 1), "Sun")


def _week_spine(lo: Column, hi: Column) -> Column:
    return F.explode(F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS")))


def weekly_issues(filtered: DataFrame) -> DataFrame:
    """Rows opened per week, every week from the first to the last one with rows.

    The spine of weeks is built from the weekly counts, which are tiny, and
    empty input gives no rows.
    """
    weekly = (
        filtered.where(F.col("created_at").isNotNull())
        .groupBy(week_ending(F.col("created_at")).alias("week_ending"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spine = weekly.agg(F.min("week_ending").alias("lo"), F.max("week_ending").alias("hi")).select(
        _week_spine(F.col("lo"), F.col("hi")).alias("week_ending")
    )
    return spine.join(weekly, "week_ending", "left").select(
        "week_ending", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("issues")
    )


def weekly_issues_by_repo(staged: DataFrame) -> DataFrame:
    """Rows opened per repository and week, gap-filled within each repository's own span."""
    weekly = (
        staged.where(F.col("created_at").isNotNull())
        .groupBy("repo", week_ending(F.col("created_at")).alias("week_ending"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spine = weekly.groupBy("repo").agg(
        F.min("week_ending").alias("lo"), F.max("week_ending").alias("hi")
    ).select("repo", _week_spine(F.col("lo"), F.col("hi")).alias("week_ending"))
    return spine.join(weekly, ["repo", "week_ending"], "left").select(
        "repo", "week_ending", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("issues")
    )


def top_contributors(filtered: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (repository, author) pairs with the most filtered rows."""
    order = [F.col("issues_opened").desc(), F.col("repo").asc(), F.col("author_login").asc()]
    top = (
        filtered.where(F.col("author_login").isNotNull())
        .groupBy("repo", "author_login")
        .agg(F.count(F.lit(1)).alias("issues_opened"))
        .orderBy(*order)
        .limit(k)
    )
    return numbered_small(top, *order).select("position", "repo", "author_login", "issues_opened")


def summary_for_repos(summary: DataFrame, repos: Sequence[str] | None) -> DataFrame:
    """Summary rows of the selected repositories, largest first."""
    chosen = summary.where(membership(F.col("repo"), repos))
    return ordered_summary(chosen)


def ordered_summary(summary: DataFrame) -> DataFrame:
    """Summary rows numbered by total issues descending, then repository."""
    cols = [c for c in summary.columns]
    return numbered(summary, F.col("total_issues").desc(), F.col("repo").asc()).select(
        "position", *cols
    )
