"""Intermediate tables of one run, and joins that broadcast only what is known to be small."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.session import shared_dir

# Rows of one or two numbers each: some tens of megabytes as a broadcast table.
BROADCAST_ROWS = 500_000
# A file has fewer rows than 2 to the power of this.
FILE_ROWS_BITS = 36


class Scratch:
    """Tables that a run writes to the shared folder to cut its lineage there.

    A lost executor costs the tasks since the last written table and no more.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.root = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
        self.written = 0

    def store(self, df: DataFrame) -> DataFrame:
        self.written += 1
        path = f"{self.root}/{self.written:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def numbered_rows(docs: DataFrame, name: str, scratch: Scratch) -> DataFrame:
    """``docs`` with a number for each row that every read gives again.

    It is the row's place in its file.  Only rows that do not come straight from files are
    stored first, so texts in files are not copied.
    """
    try:
        place = docs.metadataColumn("_metadata")
        placed = docs.select("*", place["file_path"].alias("_row_file"), place["row_index"].alias("_row_index"))
    except AnalysisException:
        return numbered_rows(scratch.store(docs), name, scratch)
    paths = sorted(row[0] for row in placed.select("_row_file").distinct().collect())
    files = docs.sparkSession.createDataFrame(list(zip(paths, range(len(paths)))), "_row_file string, _file long")
    number = F.shiftleft("_file", FILE_ROWS_BITS) + F.col("_row_index")
    return placed.join(F.broadcast(files), "_row_file").select(*docs.columns, number.alias(name))


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else left to a shuffle join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
