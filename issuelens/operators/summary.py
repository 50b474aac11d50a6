"""Per-repository summary: counts, mean days to close and leading authors.

Everything is computed from one aggregate at (repository, author) grain, so
the raw rows are scanned and shuffled once; the repository totals and the
author ranking both roll up from that much smaller result, and Spark reuses
its shuffle for both branches.  A repository that holds a third of all rows
is spread over many (repository, author) groups and is combined map-side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuelens.functions.time import days_to_tenths, mean_tenths, tenths_to_days

STATS_COLUMNS = ["repo", "total_issues", "open_issues", "closed_issues", "avg_days_to_close"]
SUMMARY_COLUMNS = STATS_COLUMNS + ["top_authors"]
RANKING_COLUMNS = ["repo", "author_login", "issues_opened", "author_rank"]


def author_grain(staged: DataFrame) -> DataFrame:
    """Counts and closed-age sums per (repo, author_login); the author may be null."""
    closed_tenths = F.when(F.col("is_closed"), days_to_tenths(F.col("days_open")))
    return staged.groupBy("repo", "author_login").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_closed")).alias("closed"),
        F.sum(closed_tenths).alias("closed_tenths"),
        F.count(closed_tenths).alias("closed_aged"),
    )


def stats_from_grain(grain: DataFrame) -> DataFrame:
    """Repository totals from the (repo, author) aggregate."""
    rolled = grain.groupBy("repo").agg(
        F.sum("rows").alias("total_issues"),
        F.sum("closed").alias("closed_issues"),
        F.sum("closed_tenths").alias("closed_tenths"),
        F.sum("closed_aged").alias("closed_aged"),
    )
    return rolled.select(
        "repo",
        F.col("total_issues").cast("long").alias("total_issues"),
        (F.col("total_issues") - F.col("closed_issues")).cast("long").alias("open_issues"),
        F.col("closed_issues").cast("long").alias("closed_issues"),
        tenths_to_days(mean_tenths(F.col("closed_tenths"), F.col("closed_aged"))).alias(
            "avg_days_to_close"
        ),
    )


def ranking_from_grain(grain: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` known authors per repository.

    Ties on the count go to the smaller login in binary code-point order, so
    ``Zed`` ranks before ``amy``.  Ranks are never shared.  The filter on the
    rank lets Spark keep only ``k`` rows per repository on each side of the
    shuffle.
    """
    counted = grain.where(F.col("author_login").isNotNull()).select(
        "repo", "author_login", F.col("rows").alias("issues_opened")
    )
    order = Window.partitionBy("repo").orderBy(
        F.col("issues_opened").desc(), F.col("author_login").asc()
    )
    return counted.withColumn("author_rank", F.row_number().over(order)).where(
        F.col("author_rank") <= k
    )


def top_authors_text(ranked: DataFrame) -> DataFrame:
    """One row per repository: the ranked logins joined with ``', '``."""
    ordered = F.array_sort(F.collect_list(F.struct("author_rank", "author_login")))
    return ranked.groupBy("repo").agg(
        F.array_join(F.transform(ordered, lambda x: x["author_login"]), ", ").alias("top_authors")
    )


def repo_issue_stats(staged: DataFrame) -> DataFrame:
    """Total, open and closed rows and the mean days to close, per repository.

    Anything whose state is not exactly ``closed`` counts as open.  The mean is
    taken over the one-place ages of closed rows and rounded again to one
    place; it is null when no closed row has an age.
    """
    return stats_from_grain(author_grain(staged)).select(STATS_COLUMNS)


def author_ranking(staged: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` authors who opened the most rows in each repository, ranked."""
    return ranking_from_grain(author_grain(staged), k).select(RANKING_COLUMNS)


def repo_issue_summary(staged: DataFrame, k: int = 5) -> DataFrame:
    """The repository summary: stats plus the top ``k`` authors.

    ``top_authors`` is null, not empty, when a repository has no known author.
    """
    grain = author_grain(staged)
    stats = stats_from_grain(grain)
    authors = top_authors_text(ranking_from_grain(grain, k))
    return stats.join(authors, "repo", "left").select(SUMMARY_COLUMNS)
