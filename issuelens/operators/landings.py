"""Landed API responses: landing choice, current runs, page cut-off, item extraction.

Issue-list responses land one row per (run, page, landing); repository
responses one row per (repository, landing).  The operators here turn them into
raw snapshot rows and quarantine records with plain DataFrame operations:

* the landing of a page is picked by an aggregation keyed on the page, so a
  body crosses the network once and only for the pages a job needs;
* the current run and the cut-off are decided per run with window functions
  over at most ``max_pages`` rows, never over a whole repository;
* items are unnested with ``posexplode`` and checked with the expressions of
  :mod:`issuelens.functions.payload`, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelens.functions import payload as P

ISSUE_PAGES_SCHEMA = (
    "run_id bigint, repo string, page int, fetched_at timestamp, status int, body string"
)
REPO_BODIES_SCHEMA = "repo string, fetched_at timestamp, status int, body string"
QUARANTINE_SCHEMA = "source string, repo string, run_id bigint, page int, reason string"

OK = 200
MAX_PAGES = 3
RECENT_ITEMS = 300
# Load stamp given to every row of a snapshot built from landed responses.
LOAD_STAMP = "2027-01-01T00:00:00+00:00"

ISSUE_COLUMNS = [
    "id",
    "repo",
    "number",
    "title",
    "state",
    "author_login",
    "created_at",
    "closed_at",
    "labels",
    "comments",
    "loaded_at",
]
REPO_COLUMNS = [
    "id",
    "name",
    "full_name",
    "stars",
    "forks",
    "language",
    "open_issues_count",
    "created_at",
    "loaded_at",
]


def successful(landings: DataFrame) -> DataFrame:
    return landings.where(F.col("status") == OK)


def page_index(pages: DataFrame) -> DataFrame:
    """One row per run and page with a status-200 landing, without its body.

    ``landings`` counts those landings, repeats included; ``fetched_at`` is the
    latest one's, the landing a reader uses.  The item count of each landing is taken where it is scanned, so only
    counts and keys cross the network.  ``n_items`` is the used landing's
    array length, null when its body is not a JSON array.
    """
    counted = successful(pages).select(
        "run_id", "repo", "page", "fetched_at", P.array_length("body").alias("n_items")
    )
    return counted.groupBy("run_id", "repo", "page").agg(
        F.count(F.lit(1)).alias("landings"),
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("n_items", "fetched_at").alias("n_items"),
    )


def cut_pages(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """The pages a bounded scan of every run reads, with their item counts."""
    near = pages.where(F.col("page").between(1, max_pages))
    return (
        mark_reads(page_index(near), max_pages)
        .where("reads")
        .select("run_id", "repo", "page", "n_items")
    )


def current_runs(pages: DataFrame) -> DataFrame:
    """``(repo, run_id)`` of each repository's current run.

    The current run is the one whose earliest landing is latest; ties go to
    the larger run id.  Only key columns are read, never a body.
    """
    firsts = pages.groupBy("repo", "run_id").agg(F.min("fetched_at").alias("first_fetch"))
    return firsts.groupBy("repo").agg(
        F.max_by("run_id", F.struct("first_fetch", "run_id")).alias("run_id")
    )


def in_current_run(pages: DataFrame) -> DataFrame:
    """Landings of current runs only.

    The run list holds one row per repository; adaptive execution turns the
    semi join into a broadcast when that list is small and keeps a shuffle
    join when it is not.
    """
    return pages.join(current_runs(pages), ["repo", "run_id"], "left_semi")


def mark_reads(used: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Flag the pages a newest-first scan of each run reads.

    The scan starts at page 1 and stops after ``max_pages``, before the first
    page with no status-200 landing and before the first page whose body is an
    empty array.  A short page, or a body that is not an array, is read.
    ``used`` must hold one row per run and page, with ``n_items``.
    """
    run = Window.partitionBy("run_id", "repo")
    in_order = run.orderBy("page")
    first_empty = F.min(F.when(F.col("n_items") == 0, F.col("page"))).over(run)
    no_gap = F.row_number().over(in_order) == F.col("page")
    return used.withColumn(
        "reads",
        no_gap
        & (F.col("page") <= F.lit(max_pages))
        & (F.col("page") < F.coalesce(first_empty, F.lit(max_pages + 1))),
    )


def page_scan(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Used landing and read flag of every page a bounded scan can reach.

    Pages beyond ``max_pages`` are cut at the scan, before any body moves.
    The latest landing of each page is chosen with a window over the run
    (ordered by page, newest landing first), so the landing choice and the
    run windows of :func:`mark_reads` share one partitioning by run: bodies
    cross the network once, or not at all when a shuffle join on the run has
    already placed them.  A run holds at most ``max_pages`` pages, so no
    partition is hot.
    """
    near = successful(pages.where(F.col("page").between(1, max_pages)))
    newest_first = Window.partitionBy("run_id", "repo").orderBy(
        F.col("page"), F.col("fetched_at").desc()
    )
    previous = F.lag("page").over(newest_first)
    used = (
        near.withColumn("_previous_page", previous)
        .where(F.col("_previous_page").isNull() | (F.col("_previous_page") != F.col("page")))
        .drop("_previous_page")
        .withColumn("n_items", P.array_length("body"))
    )
    return mark_reads(used, max_pages)


def page_failure(items: Column) -> Column:
    """Why a read page rejects its run: ``invalid_body``, ``missing_key`` or null."""
    broken_item = F.exists(items, lambda m: ~P.is_pull_request(m) & ~P.item_is_valid(m))
    return F.when(~P.all_objects(items), F.lit("invalid_body")).when(
        broken_item, F.lit("missing_key")
    )


def checked_runs(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Read pages of every current run, parsed once, with the run's first failure.

    ``first_failure`` is the lowest read page that fails, null when the whole
    run loads.  The windows share the run partitioning, so no body is
    shuffled twice.
    """
    scanned = page_scan(in_current_run(pages), max_pages).where("reads")
    parsed = scanned.select(
        "run_id",
        "repo",
        "page",
        "fetched_at",
        P.item_maps("body").alias("items"),
    ).withColumn("failure", page_failure(F.col("items")))
    run = Window.partitionBy("run_id", "repo")
    return parsed.withColumn(
        "first_failure", F.min(F.when(F.col("failure").isNotNull(), F.col("page"))).over(run)
    )


def checked_issues(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """The read pages of every current run with their raw-issue fields and any failure.

    Pull requests are dropped, and the pages of a run that fails have no issues.
    """
    items = F.filter("items", lambda m: ~P.is_pull_request(m))
    issues = F.transform(items, lambda m: F.struct(*P.issue_fields(m)))
    return checked_runs(pages, max_pages).select(
        "run_id",
        "repo",
        "page",
        "failure",
        "first_failure",
        F.when(F.col("first_failure").isNull(), issues).alias("issues"),
    )


def issue_snapshot(
    pages: DataFrame, max_pages: int = MAX_PAGES, stamp: str = LOAD_STAMP
) -> tuple[DataFrame, DataFrame]:
    """Raw issue rows and issue quarantine records from landed issue pages.

    Per repository, the current run's read pages are unnested, pull requests
    dropped and the other items projected to raw-issue columns.  A repository
    with a bad body or a broken item among its read pages yields no rows and a
    quarantine record naming the first failing page.
    """
    return split_checked(checked_issues(pages, max_pages), stamp)


def split_checked(checked: DataFrame, stamp: str = LOAD_STAMP) -> tuple[DataFrame, DataFrame]:
    """Raw issue rows and quarantine records of the pages from :func:`checked_issues`."""
    issues = (
        checked.select("repo", F.explode("issues").alias("issue"))
        .select("repo", "issue.*")
        .withColumn("loaded_at", F.lit(stamp))
        .select(*ISSUE_COLUMNS)
    )
    quarantine = checked.where(F.col("page") == F.col("first_failure")).select(
        F.lit("issues").alias("source"),
        "repo",
        "run_id",
        "page",
        F.col("failure").alias("reason"),
    )
    return issues, quarantine


def latest_repo_bodies(bodies: DataFrame) -> DataFrame:
    """Per requested repository: its latest status-200 body and how many it has.

    One aggregation: ``max_by`` orders by (is 200, fetched_at), so a failed
    fetch is used only to learn that no success exists.
    """
    ok = F.col("status") == OK
    return bodies.groupBy("repo").agg(
        F.count_if(ok).alias("successes"),
        F.max_by("body", F.struct(ok, F.col("fetched_at"))).alias("body"),
    )


def repo_snapshot(bodies: DataFrame, stamp: str = LOAD_STAMP) -> tuple[DataFrame, DataFrame]:
    """Raw repository rows and repository quarantine records from landed bodies."""
    latest = latest_repo_bodies(bodies).withColumn("obj", P.object_map("body"))
    missing = F.size(P.missing_keys(F.col("obj"), P.REPO_REQUIRED_KEYS)) > 0
    checked = latest.withColumn(
        "reason",
        F.when(F.col("successes") == 0, F.lit("no_success"))
        .when(F.col("obj").isNull(), F.lit("invalid_body"))
        .when(missing, F.lit("missing_key")),
    )
    repos = (
        checked.where(F.col("reason").isNull())
        .select(*P.repo_fields(F.col("obj")))
        .withColumn("loaded_at", F.lit(stamp))
        .select(*REPO_COLUMNS)
    )
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        F.lit("repos").alias("source"),
        "repo",
        F.lit(None).cast("bigint").alias("run_id"),
        F.lit(None).cast("int").alias("page"),
        "reason",
    )
    return repos, quarantine


def extract_items(pages: DataFrame) -> DataFrame:
    """Every valid non-pull-request item of every status-200 landing, repeats kept.

    Landings whose body is not an array of objects are skipped.  Runs without
    a shuffle: scan, parse, unnest, filter.  Each item's labels are parsed
    once and used both to check it and to project its names.
    """
    keys = ["run_id", "repo", "page", "fetched_at"]
    parsed = successful(pages).select(*keys, P.item_maps("body").alias("items"))
    item, labels = F.col("item"), F.col("label_objs")
    return (
        parsed.where(P.all_objects(F.col("items")))
        .select(*keys, F.posexplode("items").alias("position", "item"))
        .where(~P.is_pull_request(item))
        .select(*keys, "position", "item", P.label_maps(item).alias("label_objs"))
        .where(P.item_is_valid(item, labels))
        .select(
            *keys,
            F.col("position").cast("int").alias("position"),
            *P.issue_fields(item, labels),
        )
    )


def payload_violations(pages: DataFrame) -> DataFrame:
    """One row per item and broken rule in status-200 array bodies.

    Exact repeated landings count once: the violation rows, which are small,
    are deduplicated, rather than the bodies.
    """
    parsed = successful(pages).select(
        "run_id", "repo", "page", "fetched_at", P.item_maps("body").alias("items")
    )
    return (
        parsed.where(F.col("items").isNotNull())
        .select(
            "run_id",
            "repo",
            "page",
            "fetched_at",
            F.posexplode("items").alias("position", "item"),
        )
        .where(~P.is_pull_request(F.col("item")))
        .select(
            "run_id",
            "repo",
            "page",
            "fetched_at",
            F.col("position").cast("int").alias("position"),
            F.explode(P.item_violations(F.col("item"))).alias("missing_key"),
        )
        .dropDuplicates()
    )


def recent_items(pages: DataFrame, n: int = RECENT_ITEMS) -> DataFrame:
    """Per repository, the issues among its newest ``n`` items of the current run.

    Pull requests count towards ``n`` and are dropped afterwards.  Items are
    cut down to what ranks them before a page's landing is chosen, so no body
    is sorted.  The rank filter plans as a window group limit: each task
    forwards at most ``n`` rows per repository and a hot repository does not
    flood one task.
    """
    ranked = F.filter(
        P.item_maps("body"), lambda m: m["id"].isNotNull() & m["created_at"].isNotNull()
    )
    brief = F.transform(
        ranked,
        lambda m: F.struct(
            m["id"].try_cast("bigint").alias("id"),
            m["created_at"].alias("created_at"),
            P.is_pull_request(m).alias("pull_request"),
        ),
    )
    used = (
        successful(in_current_run(pages))
        .select("run_id", "repo", "page", "fetched_at", brief.alias("items"))
        .groupBy("run_id", "repo", "page")
        .agg(F.max_by("items", "fetched_at").alias("items"))
    )
    newest = Window.partitionBy("repo").orderBy(
        F.col("created_at").try_cast("timestamp").desc(), F.col("id").desc()
    )
    return (
        used.select("repo", F.inline("items"))
        .withColumn("rank", F.row_number().over(newest))
        .where(F.col("rank") <= n)
        .where(~F.col("pull_request"))
        .select("repo", "id", "created_at")
    )
