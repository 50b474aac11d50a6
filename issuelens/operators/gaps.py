"""Ranges of issue numbers that no landed response holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelens.functions.payload import item_numbers
from issuelens.operators.landings import successful

# Numbers are gathered in blocks of this many, so one array never holds more of them.
BLOCK = 16_384


def _between(before: Column, after: Column) -> Column:
    return F.struct((before + 1).alias("first_number"), (after - 1).alias("last_number"))


def missing_numbers(pages: DataFrame) -> DataFrame:
    """``(repo, first_number, last_number, missing)``, one row per longest range of missing numbers.

    Issues and pull requests of a repository share one series of numbers from 1.  A number
    is missing if it is below the highest landed one and in no status-200 landing of
    the repository, whatever its run and page.  Bodies that are no JSON array and items
    without a whole number from 1 are passed over, and so are landings without a repository.

    Repeated numbers meet in map-side sets of a block each, so that the series of a large
    repository is spread over tasks.  What a repository's blocks bring together after that is
    their first and last numbers and the ranges between.
    """
    landed = successful(pages).where(F.col("repo").isNotNull())
    numbers = landed.select("repo", F.explode(item_numbers("body")).alias("number")).where("number >= 1")
    block = F.call_function("div", F.col("number"), F.lit(BLOCK))
    blocks = numbers.groupBy("repo", block.alias("block")).agg(
        F.array_sort(F.collect_set("number")).alias("numbers")
    )
    pairs = F.zip_with(
        F.expr("slice(numbers, 1, size(numbers) - 1)"), F.expr("slice(numbers, 2, size(numbers) - 1)"), _between
    )
    ends = blocks.select(
        "repo",
        "block",
        F.element_at("numbers", 1).alias("first"),
        F.element_at("numbers", -1).alias("last"),
        pairs.alias("within"),
    ).withColumn("within", F.filter("within", lambda r: r["first_number"] <= r["last_number"]))
    last_before = F.lag("last", 1, 0).over(Window.partitionBy("repo").orderBy("block"))
    ranges = ends.withColumn("before", _between(last_before, F.col("first"))).select(
        "repo", F.inline(F.concat(F.array("before"), "within"))
    )
    return ranges.where("first_number <= last_number").withColumn(
        "missing", F.col("last_number") - F.col("first_number") + 1
    )
