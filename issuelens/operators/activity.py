"""How repositories keep up with their issues: backlog, time to close, returning authors.

Every operator first counts issues per repository and week, age or month, where partial
counts shrink the rows before they travel.  The windows after that see at most one row
per repository and week or age, however many issues a repository has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelens.functions.time import utc_date
from issuelens.operators.report import week_ending


def _event(at: Column, opened: int, closed: int) -> Column:
    return F.struct(at.alias("at"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))


def weekly_backlog(staged: DataFrame) -> DataFrame:
    """``(repo, week_ending, opened, closed, open_issues)`` for every week of a repository's span.

    ``staged`` has one row per issue.  An issue opens at ``created_at`` and closes at
    ``closed_at``, or at once if that is earlier; without ``closed_at`` it stays open,
    whatever its state.  Issues without a creation time are left out.  The span
    runs from the first to the last week with an opening or closing.
    """
    opening = _event(F.col("created_at"), opened=1, closed=0)
    closing = _event(F.greatest("created_at", "closed_at"), opened=0, closed=1)
    both = F.when(F.col("closed_at").isNull(), F.array(opening)).otherwise(F.array(opening, closing))
    events = staged.where(F.col("created_at").isNotNull()).select("repo", F.inline(both))
    busy = events.groupBy("repo", week_ending(F.col("at")).alias("week")).agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    )
    in_order = Window.partitionBy("repo").orderBy("week")
    still_open = F.sum(F.col("opened") - F.col("closed")).over(in_order)
    # Each busy week also stands for the quiet ones before the next.
    last_quiet = F.coalesce(F.date_sub(F.lead("week").over(in_order), 7), F.col("week"))
    weeks = F.explode(F.sequence("week", "last_quiet", F.expr("interval 7 days")))
    busy_week = F.col("week_ending") == F.col("week")
    return (
        busy.select("*", still_open.alias("open_issues"), last_quiet.alias("last_quiet"))
        .select("*", weeks.alias("week_ending"))
        .select(
            "repo",
            "week_ending",
            F.when(busy_week, F.col("opened")).otherwise(0).alias("opened"),
            F.when(busy_week, F.col("closed")).otherwise(0).alias("closed"),
            "open_issues",
        )
    )


def close_time_curve(staged: DataFrame) -> DataFrame:
    """``(repo, days, at_risk, closed, share_open)``: the share of issues open beyond each age.

    ``staged`` has one row per issue.  The Kaplan-Meier estimate also counts issues that are
    still open, for as long as they have been.  There is one row for each age at which
    an issue closed; issues without an age are left out.
    """
    by_age = (
        staged.where(F.col("days_open").isNotNull())
        .groupBy("repo", F.col("days_open").alias("days"))
        .agg(F.count(F.lit(1)).alias("issues"), F.count_if("is_closed").alias("closed"))
    )
    repo = Window.partitionBy("repo")
    at_risk = F.sum("issues").over(repo.orderBy(F.desc("days")))
    closings = by_age.withColumn("at_risk", at_risk).where(F.col("closed") > 0)
    up_to_here = repo.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.product(1 - F.col("closed") / F.col("at_risk")).over(up_to_here)
    return closings.select("repo", "days", "at_risk", "closed", share.alias("share_open"))


def contributor_cohorts(staged: DataFrame) -> DataFrame:
    """``(repo, cohort_month, months_later, authors)``: who opens issues again, and when.

    An author's cohort is the month of their first issue in the repository.  Repeated rows
    change nothing; rows without an author or creation time are left out.
    """
    month = F.trunc(utc_date(F.col("created_at")), "month")
    # One row per author, with the months as a set: map-side, repeated issues are gone.
    authors = (
        staged.where(F.col("author_login").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("repo", "author_login")
        .agg(F.collect_set(month).alias("months"))
    )
    active = authors.select("repo", F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = F.months_between("month", "cohort_month").cast("int")
    return active.groupBy("repo", "cohort_month", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("authors")
    )
