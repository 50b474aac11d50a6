"""Turns raw documents into token ids for training, one stage after the other.

Every stage works on what the one before it kept, is written as Parquet and read again.
Ids may be missing or repeat, so a stage numbers its rows and drops and masks by these numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm import decontaminate, jaccard_join, quality_rules, secret_scan
from issuelens.llm.jobs import token_rows
from issuelens.llm.scratch import Scratch, numbered_rows, sized
from issuelens.sources.tables import read_table

ROW = "row_number"


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    return quality_rules.passing(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    scratch = Scratch(spark, "near-copies")
    rows = numbered_rows(docs, ROW, scratch)
    groups = jaccard_join.similar_groups(spark, _by_number(rows, "text")).withColumnRenamed("doc_id", ROW)
    groups = scratch.store(groups.join(rows.select(ROW, "doc_id"), ROW))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW}")
    return _without(scratch, rows, groups.join(kept, ROW, "left_anti"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold benchmark passages."""
    scratch = Scratch(spark, "benchmark-texts")
    rows = numbered_rows(docs, ROW, scratch)
    items = read_table(spark, sf_dir, "benchmark")
    overlap = decontaminate.benchmark_overlap(spark, _by_number(rows, "text"), items)
    return _without(scratch, rows, overlap.where("contaminated").withColumnRenamed("doc_id", ROW))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts and counts their characters anew."""
    rows = numbered_rows(docs, ROW, Scratch(spark, "masking"))
    found = secret_scan.find_secrets(spark, _by_number(rows, F.col("source").alias("path"), "text"))
    masked = secret_scan.redact(rows, found, key=ROW).drop(ROW)
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", size)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of what is left, with digests of them and of the texts they decode to."""
    return token_rows(docs)


def _by_number(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """The given columns, with the row's number as the document's id."""
    return rows.select(F.col(ROW).alias("doc_id"), *columns)


def _without(scratch: Scratch, rows: DataFrame, dropped: DataFrame) -> DataFrame:
    numbers = scratch.store(dropped.select(ROW))
    return rows.join(sized(numbers), ROW, "left_anti").drop(ROW)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secret scan", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the last one's result."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
