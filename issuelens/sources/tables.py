"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder, e.g. ``issue_rows``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_declared(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """One Parquet table read with a declared schema, so that a changed file fails loudly
    instead of silently changing the job's column types."""
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
