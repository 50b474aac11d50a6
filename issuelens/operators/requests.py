"""Requests to the tracker for configured repositories, answered from landed responses.

Every entry of a tracked list asks for its repository and then for its newest issue
pages, one after the other.  Landed responses answer as the tracker did, so a fetch can be
repeated without it: to try a changed list or ingest on known answers.

A request has the columns ``list_id, position, page, repo, path, status, body``.  A
repository that never landed gives no answer: status and body are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelens.functions import payload as P
from issuelens.operators.landings import MAX_PAGES, OK, in_current_run
from issuelens.operators.tracked import issues_path

REQUEST_COLUMNS = ["list_id", "position", "page", "repo", "path", "status", "body"]
# What the tracker answers for a page behind the last one.
NO_ITEMS = "[]"


def _answers(landings: DataFrame, *keys: str) -> DataFrame:
    """The latest successful landing for each key, or the latest of all if none succeeded."""
    succeeded = F.coalesce(F.col("status") == OK, F.lit(False))
    answer = F.max_by(F.struct("status", "body"), F.struct(succeeded, "fetched_at"))
    return landings.groupBy(*keys).agg(answer.alias("answer"))


def _of_entries(landings: DataFrame, entries: DataFrame) -> DataFrame:
    """Landings of the configured repositories; the others' bodies never move."""
    return landings.join(entries.select("repo").distinct(), "repo", "left_semi")


def repository_requests(entries: DataFrame, bodies: DataFrame) -> DataFrame:
    """The repository request of every entry, as page 0, answered from ``bodies``."""
    answers = _answers(_of_entries(bodies, entries), "repo")
    answered = entries.join(answers, "repo", "left").select("*", F.lit(0).alias("page"), "answer.*")
    return answered.withColumn("path", F.concat(F.lit("/repos/"), "repo")).select(REQUEST_COLUMNS)


def _ends_scan(status: Column, body: Column) -> Column:
    """No later page is asked for after a missing, failed or empty one."""
    return F.coalesce((status != OK) | (P.array_length(body) == 0), status.isNull())


def issue_requests(entries: DataFrame, pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """The issue-page requests of every entry, answered from each repository's current run.

    A page that the run lacks is answered with an empty array.  An entry's pages end
    with the first that is unanswered, failed or empty, and at the latest with
    ``max_pages``; entries do not affect each other.
    """
    current = in_current_run(_of_entries(pages, entries))
    answers = _answers(current.where(F.col("page").between(1, max_pages)), "repo", "page")
    landed = current.select("repo").distinct().withColumn("has_landed", F.lit(True))
    behind_last = F.struct(F.lit(OK).alias("status"), F.lit(NO_ITEMS).alias("body"))
    every_page = F.explode(F.sequence(F.lit(1), F.lit(max_pages))).alias("page")
    answered = (
        entries.select("list_id", "position", "repo", every_page)
        .join(landed, "repo", "left")
        .join(answers, ["repo", "page"], "left")
        .withColumn("answer", F.coalesce("answer", F.when(F.col("has_landed"), behind_last)))
        .select("list_id", "position", "page", "repo", "answer.*")
    )
    earlier = (
        Window.partitionBy("list_id", "position")
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ended = F.max(_ends_scan(F.col("status"), F.col("body"))).over(earlier)
    return (
        answered.withColumn("ended", F.coalesce(ended, F.lit(False)))
        .where(~F.col("ended"))
        .withColumn("path", issues_path(F.col("repo")))
        .select(REQUEST_COLUMNS)
    )
