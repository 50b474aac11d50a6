"""Where published tables and stream progress live."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from issuelens.plans import summary
from issuelens.session import shared_dir, store_root
from issuelens.sources.snapshots import current_run, run_path


def test_shared_dir_is_the_configured_folder(spark):
    """Not the folder Spark makes per application, so a later application finds the same tables."""
    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert shared_dir(spark) == configured
    assert spark.sparkContext.getCheckpointDir().rstrip("/").rsplit("/", 1)[0].endswith(
        configured.split(":", 1)[-1]
    )


def test_store_root_differs_per_data_folder(spark, sf001, odd):
    assert store_root(spark, sf001) != store_root(spark, odd)
    assert store_root(spark, sf001) == store_root(spark, sf001 + os.sep)


def test_store_of_a_location_with_a_scheme_ignores_the_working_directory(spark, tmp_path, monkeypatch):
    before = store_root(spark, "s3a://bucket/data")
    monkeypatch.chdir(tmp_path)
    assert store_root(spark, "s3a://bucket/data/") == before


def test_saved_summary_is_the_run_just_written(spark, sf001, odd):
    """Each folder's summary is kept apart, and a job returns the table it wrote itself."""

    def issues(df):
        return df.agg(F.sum("total_issues")).first()[0]

    want_small = issues(summary.repo_issue_stats(spark, odd))
    want_large = issues(summary.repo_issue_stats(spark, sf001))
    assert want_small != want_large
    assert issues(summary.repo_issue_summary(spark, odd)) == want_small
    assert issues(summary.repo_issue_summary(spark, sf001)) == want_large
    # The odd folder's summary stays its own after the other folder's was written.
    root = f"{store_root(spark, odd)}/tables"
    newest = current_run(spark, root, "repo_issue_summary")
    kept = spark.read.parquet(run_path(root, "repo_issue_summary", newest))
    assert issues(kept) == want_small
