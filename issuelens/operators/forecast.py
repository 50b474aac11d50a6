"""How many issues each repository can expect in the coming weeks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuelens.operators.report import week_ending

YEAR = 52
# Weeks after which a past week counts half; None counts all weeks of the year alike.
HALF_LIVES = (None, 52, 26, 13, 8, 4)


def _rate(half_life: int | None, end: dt.date) -> Column:
    """Weighted mean of the weekly counts of the year up to ``end``; weeks without a row count as 0."""
    decay = 1.0 if half_life is None else 0.5 ** (1 / half_life)
    age = F.date_diff(F.lit(end), "week_ending") / 7
    weight = F.when(age.between(0, YEAR - 1), F.pow(F.lit(decay), age)).otherwise(0.0)
    return F.sum(F.col("issues") * weight) / F.lit(sum(decay**w for w in range(YEAR)))


def issue_forecast(
    issues: DataFrame, last_week: dt.date, weeks: int = 13, half_lives: Sequence[int | None] = HALF_LIVES
) -> DataFrame:
    """``(repo, week_ending, forecast)``: issues expected in each of the ``weeks`` after ``last_week``.

    ``issues`` has one row per issue, with an instant ``created_at``, and ``last_week`` is a Sunday.
    Every repository with an issue up to then is forecast, at 0 if it had none for a year.  Issues
    created later, or without a repository or creation time, do not count.

    The forecast is a mean of the past year that may favour its later weeks.  How much it does is
    the same for all repositories: what would have had the least squared error in the
    last ``weeks`` known weeks.  Counts per repository and week are all that is shuffled.
    """
    weekly = (
        issues.select("repo", week_ending(F.col("created_at")).alias("week_ending"))
        .where(F.col("repo").isNotNull() & (F.col("week_ending") <= F.lit(last_week)))
        .groupBy("repo", "week_ending")
        .agg(F.count(F.lit(1)).alias("issues"))
    )
    trial_end = last_week - dt.timedelta(weeks=weeks)
    came = F.sum(F.when(F.col("week_ending") > F.lit(trial_end), F.col("issues")).otherwise(0))
    names = range(len(half_lives))
    per_repo = weekly.groupBy("repo").agg(
        came.alias("came"),
        *(_rate(h, trial_end).alias(f"trial{i}") for i, h in enumerate(half_lives)),
    )
    # The squared errors of a steady forecast, less the squares of the counts, which all have in common.
    error = lambda i: F.sum(weeks * F.col(f"trial{i}") ** 2 - 2 * F.col(f"trial{i}") * F.col("came"))
    errors = per_repo.agg(*(F.coalesce(error(i), F.lit(0.0)) for i in names)).first()
    best = half_lives[min(names, key=lambda i: errors[i])]
    coming = F.array(*(F.lit(last_week + dt.timedelta(weeks=w + 1)) for w in range(weeks)))
    return (
        weekly.groupBy("repo")
        .agg(_rate(best, last_week).alias("forecast"))
        .select("repo", F.explode(coming).alias("week_ending"), "forecast")
    )
