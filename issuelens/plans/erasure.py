"""Erasing people who ask to be forgotten, without losing their issues."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from issuelens.operators import staging, summary
from issuelens.operators.erasure import erased_landings, erased_rows
from issuelens.plans.replay import digest
from issuelens.plans.summary import AS_OF
from issuelens.session import store_root, use_utc
from issuelens.sources.snapshots import Replacement, current_record, read_published, superseded_runs
from issuelens.sources.tables import read_table

log = logging.getLogger(__name__)

ROWS, LANDINGS, SUMMARY = "issue_rows", "issue_pages", "repo_issue_summary"
ERASED = {ROWS: (erased_rows, "author_login"), LANDINGS: (erased_landings, "body")}
LOGINS = ["marrow", "ZedQuill"]


def erase_authors(spark: SparkSession, root: str, logins: Sequence[str], tables: dict[str, Replacement]) -> None:
    """Erase ``logins`` as authors from the stored tables under ``root``.

    A table that names one of them is replaced.  The summary is rebuilt whenever it
    was not made from the current rows, so a run that failed halfway is completed by the next.
    Copies that ``tables`` wrote are deleted once they are superseded; those of earlier runs stay in storage, and
    are logged for their owner to delete.
    """
    for name, (erase, column) in ERASED.items():
        stored = read_published(spark, root, name)
        erased = erase(stored.withColumn("before", stored[column]), logins)
        if not erased.where(~erased[column].eqNullSafe(erased["before"])).isEmpty():
            tables[name].publish(erase(stored, logins), current_record(spark, root, name).get("note"))
    rows_run = current_record(spark, root, ROWS)["run_id"]
    built_from = (current_record(spark, root, SUMMARY) or {}).get("note")
    if built_from != {"rows": rows_run}:
        staged = staging.stage_issues(read_published(spark, root, ROWS), AS_OF)
        tables[SUMMARY].publish(summary.repo_issue_summary(staged, k=5), {"rows": rows_run})
    for name in tables:
        for path in superseded_runs(spark, root, name):
            log.warning("an older copy may still name erased authors: %s", path)


def store_copies(spark: SparkSession, data_dir: str, root: str, tables: dict[str, Replacement]) -> None:
    """Copy the raw issue table and the landed responses to ``root``, unless these same rows were copied before."""
    for name in ERASED:
        source = read_table(spark, data_dir, name)
        note = {"source": digest(source)}
        if (current_record(spark, root, name) or {}).get("note") != note:
            tables[name].publish(source, note)


def author_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw issue table after two authors were erased from it, the landed responses and the summary."""
    use_utc(spark)
    root = f"{store_root(spark, data_dir)}/erased"
    tables = {name: Replacement(spark, root, name) for name in (ROWS, LANDINGS, SUMMARY)}
    store_copies(spark, data_dir, root, tables)
    erase_authors(spark, root, LOGINS, tables)
    return read_published(spark, root, ROWS)


# DuckDB statement of the same result over a view named issue_rows.
AUTHOR_ERASURE_SQL = """
select * replace (case when author_login not in ('marrow', 'ZedQuill') then author_login end as author_login)
from issue_rows
"""
