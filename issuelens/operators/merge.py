"""Merging loads: one current row per key, newer loads replacing older ones.

Raw tables are appended by every load, so an issue fetched again shows up
again with its newer state.  The merge keeps, per key, the row ranked first by
an explicit order; the order spells out every tie-break so reruns agree.
The shuffle is on the key, whose groups hold at most one row per load, and
``row_number() <= 1`` lets Spark drop losers before the shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelens.functions.time import instant

ISSUE_KEY = ["repo", "id"]
REPO_KEY = ["id"]

RAW_ISSUE_COLUMNS = [
    "id", "repo", "number", "title", "state", "author_login", "created_at", "closed_at",
    "labels", "comments", "loaded_at",
]
RAW_REPO_COLUMNS = [
    "id", "name", "full_name", "stars", "forks", "language", "open_issues_count",
    "created_at", "loaded_at",
]


def issue_order() -> list[Column]:
    """Latest load first, then most comments, latest close text, state, title, earliest creation."""
    return [
        instant("loaded_at").desc_nulls_last(),
        F.col("comments").desc_nulls_last(),
        F.col("closed_at").desc_nulls_last(),
        F.col("state").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
        instant("created_at").asc_nulls_last(),
    ]


def repo_order() -> list[Column]:
    """Latest load first, then most stars, most forks, and the smaller full name."""
    return [
        instant("loaded_at").desc_nulls_last(),
        F.col("stars").desc_nulls_last(),
        F.col("forks").desc_nulls_last(),
        F.col("full_name").asc_nulls_last(),
    ]


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """The first row per key under ``order``; rows with a null key part are left out."""
    keyed = rows
    for k in key:
        keyed = keyed.where(F.col(k).isNotNull())
    w = Window.partitionBy(*key).orderBy(*order)
    return keyed.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") <= 1).select(
        *columns
    )


def upsert(
    current: DataFrame | None,
    incoming: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str],
    bucket: str | None = None,
) -> DataFrame:
    """Merge ``incoming`` rows into an existing current table.

    On a full tie the row already in the table wins, so merging the same
    loads again changes nothing.  ``bucket`` names a column that equal keys share; the
    result has it and is dealt out by it, in the same shuffle that joins the keys.
    """
    if bucket:
        key, columns = [bucket, *key], [*columns, bucket]
    tagged = incoming.select(*columns).withColumn("_held", F.lit(1))
    if current is not None:
        tagged = current.select(*columns).withColumn("_held", F.lit(0)).unionByName(tagged)
    if bucket:
        tagged = tagged.repartition(bucket)
    return latest_per_key(tagged, key, [*order, F.col("_held").asc()], columns)


def current_issues(
    raw: DataFrame, current: DataFrame | None = None, bucket: str | None = None
) -> DataFrame:
    """One current row per (repo, id) of the raw issue table."""
    return upsert(current, raw, ISSUE_KEY, issue_order(), RAW_ISSUE_COLUMNS, bucket)


def current_repos(
    raw: DataFrame, current: DataFrame | None = None, bucket: str | None = None
) -> DataFrame:
    """One current row per repository id of the raw repository table."""
    return upsert(current, raw, REPO_KEY, repo_order(), RAW_REPO_COLUMNS, bucket)
