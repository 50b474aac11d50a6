"""State history of issues: runs of equal states over the loads that hold an issue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuelens.functions.time import instant


def state_history(raw: DataFrame) -> DataFrame:
    """``(repo, issue_id, state, valid_from, valid_to, loads)``, one row per period.

    An issue's state in a load is that of the row which
    :func:`issuelens.operators.merge.issue_order` ranks first there.  A period is a longest
    run of loads with the same state, null being a state of its own; it ends where the
    next begins, and the last one is open.  Loads without the issue do not
    matter.  Rows without an id, repository or load time are left out.

    All windows share one shuffle and sort by issue, and an issue has a few rows per load.
    """
    rows = raw.select(
        "repo",
        F.col("id").alias("issue_id"),
        instant("loaded_at").alias("valid_from"),
        "comments",
        "closed_at",
        "state",
    ).dropna(subset=["repo", "issue_id", "valid_from"])
    issue = Window.partitionBy("repo", "issue_id")
    ranked = issue.orderBy(
        "valid_from",
        F.col("comments").desc_nulls_last(),
        F.col("closed_at").desc_nulls_last(),
        F.col("state").asc_nulls_last(),
    )
    earlier_row = F.lag("valid_from").over(ranked)
    per_load = rows.withColumn("earlier_row", earlier_row).where(
        F.col("earlier_row").isNull() | (F.col("earlier_row") < F.col("valid_from"))
    )
    by_load = issue.orderBy("valid_from")
    numbered = per_load.select(
        "repo",
        "issue_id",
        "state",
        "valid_from",
        F.row_number().over(by_load).alias("load"),
        F.count(F.lit(1)).over(issue).alias("all_loads"),
        F.lag("state").over(by_load).alias("state_before"),
    )
    begins = numbered.where((F.col("load") == 1) | ~F.col("state").eqNullSafe(F.col("state_before")))
    next_load = F.coalesce(F.lead("load").over(by_load), F.col("all_loads") + 1)
    return begins.select(
        "repo",
        "issue_id",
        "state",
        "valid_from",
        F.lead("valid_from").over(by_load).alias("valid_to"),
        (next_load - F.col("load")).cast("long").alias("loads"),
    )
