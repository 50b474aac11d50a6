"""Fetching the configured repositories, with landed responses in the tracker's place.

:func:`issuelens.plans.ingest.land_from_api` asks the tracker itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.operators.requests import REQUEST_COLUMNS, issue_requests, repository_requests
from issuelens.plans.ingest import issue_pages, landed_root, repo_bodies
from issuelens.plans.normalise import tracked_repos
from issuelens.sources.snapshots import new_run_id
from issuelens.sources.tables import read_table, table_path


def replay_fetch(spark: SparkSession, data_dir: str) -> str:
    """Repeat the fetch of every configured repository; returns the folder it landed in.

    The folder holds ``issue_pages`` and ``repo_bodies`` as every ingest job reads them, with
    the list entry and path of each request as further columns.  Each entry is a fetch run.
    """
    entries = tracked_repos(spark, data_dir)
    fetch_id = new_run_id()
    folder = f"{landed_root(spark, data_dir)}/fetched/{fetch_id}"
    requests = {
        "repo_bodies": repository_requests(entries, repo_bodies(spark, data_dir)),
        "issue_pages": issue_requests(entries, issue_pages(spark, data_dir)),
    }
    for name, answered in requests.items():
        answered.select(
            F.xxhash64(F.lit(fetch_id), "list_id", "position").alias("run_id"),
            F.current_timestamp().alias("fetched_at"),
            *REQUEST_COLUMNS,
        ).write.parquet(table_path(folder, name))
    return folder


def tracked_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request for the configured repositories with its response, as landed."""
    folder = replay_fetch(spark, data_dir)
    landed = [read_table(spark, folder, name) for name in ("repo_bodies", "issue_pages")]
    return landed[0].unionByName(landed[1]).select(REQUEST_COLUMNS)
