"""The continuous issue ingest, run over what has landed so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuelens.plans.ingest import landed_root
from issuelens.session import use_utc
from issuelens.sources.tables import table_path
from issuelens.streaming import issue_pages


def issue_pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every landed issue page as a stream, then return the published raw issues.

    The stream keeps its progress beside the published table, so running this
    again resumes: only landings not yet processed are read.
    """
    use_utc(spark)
    root = f"{landed_root(spark, data_dir)}/stream"
    query = issue_pages.start(spark, table_path(data_dir, "issue_pages"), root)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return issue_pages.published_issues(spark, root)
