"""Load bookkeeping: rows per load and names missing on one side of a link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelens.functions.time import instant


def rows_per_load(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, loaded_at, row_count)`` for every load stamp of every table."""
    parts = [
        df.groupBy(instant("loaded_at").alias("loaded_at"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "loaded_at", "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unlinked_names(issues: DataFrame, repos: DataFrame) -> DataFrame:
    """Names present on exactly one side of ``issues.repo = repos.full_name``, exact match."""
    left = (
        issues.where(F.col("repo").isNotNull())
        .groupBy(F.col("repo").alias("name"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    right = (
        repos.where(F.col("full_name").isNotNull())
        .select(F.col("full_name").alias("name"))
        .distinct()
        .withColumn("in_repos", F.lit(True))
    )
    joined = left.join(right, "name", "full_outer").where(
        F.col("n").isNull() | F.col("in_repos").isNull()
    )
    return joined.select(
        "name",
        F.when(F.col("in_repos").isNull(), F.lit("issues_only")).otherwise(F.lit("repos_only")).alias("side"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("issue_rows"),
    )
