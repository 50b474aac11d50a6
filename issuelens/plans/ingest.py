"""Ingest jobs: landed API responses to raw snapshot tables.

``issue_ingest`` and ``repo_ingest`` publish one raw table each;
``raw_snapshot_refresh`` publishes both as a pair; ``refresh_run`` continues
with staging, the summary and the checks.  Every publish goes through
:mod:`issuelens.sources.snapshots`, so a failed run leaves the previous
tables readable and readers never see half of a pair.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from issuelens.operators import landings, staging, summary
from issuelens.plans.quality import run_checks
from issuelens.plans.summary import AS_OF
from issuelens.session import store_root, use_utc
from issuelens.sources import tracker_api
from issuelens.sources.snapshots import commit, new_run_id, read_published, run_path, write_table
from issuelens.sources.tables import read_declared, table_path

log = logging.getLogger(__name__)

ISSUES_TABLE = "issues"
REPOS_TABLE = "repos"
QUARANTINE_TABLE = "quarantine"
COUNTS_SCHEMA = "table_name string, row_count bigint"


def issue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_declared(spark, data_dir, "issue_pages", landings.ISSUE_PAGES_SCHEMA)


def repo_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_declared(spark, data_dir, "repo_bodies", landings.REPO_BODIES_SCHEMA)


def landed_root(spark: SparkSession, data_dir: str) -> str:
    """Where the tables built from landed responses of ``data_dir`` are published."""
    return f"{store_root(spark, data_dir)}/landed"


def land_from_api(
    spark: SparkSession,
    data_dir: str,
    repos: str,
    base_url: str,
    formats: tuple[str, str] = ("tracker_issue_pages", "tracker_repo_bodies"),
    **options: str,
) -> dict[str, int]:
    """Fetch issue pages and repository objects and append them to a data folder.

    One task per repository for each resource.  The landings are appended as
    new files of ``issue_pages.parquet`` and ``repo_bodies.parquet``, which the
    batch ingest reads and the streaming ingest picks up as they appear.
    ``formats`` names the two registered sources to read from; ``options`` are theirs, among
    them the place of the token.  Returns the landings written by this call, per table.
    """
    tracker_api.register(spark)
    landed = {}
    for name, fmt in zip(("issue_pages", "repo_bodies"), formats):
        reader = spark.read.format(fmt).option("repos", repos).option("base_url", base_url)
        for key, value in options.items():
            reader = reader.option(key, str(value))
        seen = Observation(f"landed_{name}")
        reader.load().observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(
            table_path(data_dir, name)
        )
        landed[name] = int(seen.get["rows"])
    return landed


def issue_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid issue item of every landed page, pull requests dropped, repeats kept."""
    return landings.extract_items(issue_pages(spark, data_dir))


def payload_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of landed pages that break the required-key rules, one row per broken rule."""
    return landings.payload_violations(issue_pages(spark, data_dir))


def recent_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues among each repository's newest 300 items of its current run."""
    return landings.recent_items(issue_pages(spark, data_dir), landings.RECENT_ITEMS)


def paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run and page with a successful landing: landings, the one used, its items."""
    return landings.page_index(issue_pages(spark, data_dir)).select(
        "run_id", "repo", "page", "landings", "fetched_at", "n_items"
    )


def page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages a newest-first scan of each run reads, at most three, stopping at an empty page."""
    return landings.cut_pages(issue_pages(spark, data_dir), landings.MAX_PAGES)


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories the issue and repository ingests reject, with the first reason."""
    _, bad_issues = landings.issue_snapshot(issue_pages(spark, data_dir))
    _, bad_repos = landings.repo_snapshot(repo_bodies(spark, data_dir))
    return bad_issues.unionByName(bad_repos)


def _publish(
    spark: SparkSession, root: str, tables: dict[str, DataFrame]
) -> tuple[str, dict[str, int]]:
    """Write every table of one load, then publish them together; returns the run and rows written."""
    run_id = new_run_id()
    counts = {name: write_table(root, name, df, run_id) for name, df in tables.items()}
    commit(spark, root, run_id, counts)
    for name, n in counts.items():
        log.info("published %s: %d rows (run %s)", name, n, run_id)
    return run_id, counts


@contextmanager
def _issue_tables(spark: SparkSession, data_dir: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Raw issue rows and quarantine records, to be written before the block ends.

    Both are taken from the checked pages, which stay on the executors' disks
    meanwhile, so each landed body is moved and parsed once.
    """
    checked = landings.checked_issues(issue_pages(spark, data_dir)).persist(StorageLevel.DISK_ONLY)
    try:
        yield landings.split_checked(checked)
    finally:
        checked.unpersist()


def issue_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the raw issue snapshot and its quarantine; return the snapshot."""
    root = f"{landed_root(spark, data_dir)}/issue_ingest"
    with _issue_tables(spark, data_dir) as (issues, bad):
        run_id, _ = _publish(spark, root, {ISSUES_TABLE: issues, QUARANTINE_TABLE: bad})
    return spark.read.parquet(run_path(root, ISSUES_TABLE, run_id))


def repo_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the raw repository snapshot and its quarantine; return the snapshot."""
    repos, bad = landings.repo_snapshot(repo_bodies(spark, data_dir))
    root = f"{landed_root(spark, data_dir)}/repo_ingest"
    run_id, _ = _publish(spark, root, {REPOS_TABLE: repos, QUARANTINE_TABLE: bad})
    return spark.read.parquet(run_path(root, REPOS_TABLE, run_id))


def refresh_raw(spark: SparkSession, data_dir: str, root: str) -> tuple[str, dict[str, int]]:
    """Load both raw tables and their quarantine in one run and publish them as one unit.

    Returns the run id and the rows written per table.
    """
    repos, bad_repos = landings.repo_snapshot(repo_bodies(spark, data_dir))
    with _issue_tables(spark, data_dir) as (issues, bad_issues):
        return _publish(
            spark,
            root,
            {
                ISSUES_TABLE: issues,
                REPOS_TABLE: repos,
                QUARANTINE_TABLE: bad_issues.unionByName(bad_repos),
            },
        )


def raw_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both raw tables together by full replacement; rows written per table."""
    _, counts = refresh_raw(spark, data_dir, f"{landed_root(spark, data_dir)}/raw")
    return spark.createDataFrame(
        [(name, counts[name]) for name in (ISSUES_TABLE, REPOS_TABLE)], COUNTS_SCHEMA
    )


def refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole refresh: raw pair, then staging and the summary, then the checks.

    Nothing downstream is rebuilt unless the raw pair was published; a failure
    before that point raises and leaves every previous table readable.
    Returns the new summary as saved.
    """
    root = f"{landed_root(spark, data_dir)}/refresh"
    raw_run, _ = refresh_raw(spark, data_dir, root)
    raw = spark.read.parquet(run_path(root, ISSUES_TABLE, raw_run))
    staged = staging.stage_issues(raw, AS_OF)
    run_id, _ = _publish(
        spark, root, {"repo_issue_summary": summary.repo_issue_summary(staged, k=5)}
    )
    saved = spark.read.parquet(run_path(root, "repo_issue_summary", run_id))
    run_checks(spark, root, staged, saved)
    return saved


# DuckDB statements of the same results over a view named issue_pages.
PAGED_SOURCE_SQL = """
with ok as (
  select run_id, repo, page, fetched_at,
         case when json_valid(body) then
           case when json_type(body) = 'ARRAY' then cast(json_array_length(body) as bigint) end
         end as n_items
  from issue_pages where status = 200
)
select run_id, repo, page, cast(count(*) as bigint) as landings, max(fetched_at) as fetched_at,
       arg_max_null(n_items, fetched_at) as n_items
from ok group by run_id, repo, page
"""

PAGE_CUTOFF_SQL = f"""
with used as ({PAGED_SOURCE_SQL}),
near as (select run_id, repo, page, n_items from used where page between 1 and 3)
select u.run_id, u.repo, u.page, u.n_items
from near u
where (select count(*) from near v
       where v.run_id = u.run_id and v.page <= u.page
         and (v.n_items is null or v.n_items <> 0)) = u.page
"""
