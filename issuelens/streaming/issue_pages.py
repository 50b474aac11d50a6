"""Continuous ingest of issue-list responses as they land.

Landings are read as a file stream with a declared schema.  Each micro-batch:

1. appends its landings to a landing log, partitioned by a hash bucket of the
   repository, and records each run's first landing in a small run index;
2. recomputes the raw issue rows and quarantine of every repository the batch
   touched, from the landings of its current run, with the same operator as
   the batch job (:func:`issuelens.operators.landings.issue_snapshot`); those
   landings are kept as the repository's hot rows, so the next batch starts
   from them instead of the whole log;
3. writes those rows as the batch's contribution and the list of repositories
   it now owns, then commits the attempt with one manifest record.

Every ``COMPACT_EVERY`` batches, a batch also writes the run index and the
owner map folded to one row per run and per repository.  Later batches and
readers take the newest committed fold plus the attempts of the batches after
it, so the folders a batch reads stay bounded however long the stream runs.
Publish records are kept apart in the same way: a fold begins a new folder of
records with its own, and only the newest two of these folders are ever read.

Every write goes to a fresh ``run=<attempt>`` folder and nothing is
overwritten or deleted.  Readers use, per batch, its newest committed
attempt, so a batch interrupted before its commit is never read, and a batch
replayed after a restart commits a new attempt with the same content.  The
stream's checkpoint records the files already processed, so a stop and
restart neither loses nor repeats rows.  The published table is every
repository's rows from the latest batch that touched it.  Work per batch
grows with the repositories the batch touches, not with the table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from issuelens.operators import landings
from issuelens.sources import snapshots
from issuelens.sources.snapshots import write_table

BUCKETS = 64
LOG = "landing_log"
CONTRIB = "contributions"
OWNERS = "owners"
QUARANTINE = "quarantine"
HOT = "hot"
PLAN = "plan"
RUN_INDEX = "run_index"
INDEX_FOLD = "run_index_folded"
OWNERS_FOLD = "owners_folded"
ATTEMPTS_FOLD = "attempts_folded"
# Folder of the record folders that folds begin.
EPOCHS = "epochs"
# Batches between folds of the run index, the owner map and the list of attempts.
COMPACT_EVERY = 32
RUN_INDEX_SCHEMA = "repo string, run_id bigint, first_fetch timestamp, first_batch bigint"
# ``hot_pages`` is the page limit that the repository's hot rows were kept up to.
OWNERS_SCHEMA = "repo string, hot_run_id bigint, hot_pages int"
OWNERS_FOLD_SCHEMA = "repo string, hot_run_id bigint, hot_pages int, owner string"
ATTEMPTS_SCHEMA = "attempt string"
RAW_ISSUE_SCHEMA = (
    "id bigint, repo string, number bigint, title string, state string, author_login string, "
    "created_at string, closed_at string, labels array<string>, comments bigint, loaded_at string"
)


def bucket_of(repo) -> F.Column:
    """Stable hash bucket of a repository name."""
    return F.pmod(F.xxhash64(repo), F.lit(BUCKETS)).cast("int")


def attempt_id(batch_id: int) -> str:
    """Id of one attempt at a batch; ids of later batches sort after earlier ones."""
    return f"b{batch_id:012d}-a{uuid.uuid4().hex[:12]}"


def _batch_of(run: str) -> int:
    return int(run[1:].split("-", 1)[0])


def _status(spark: SparkSession, path: str) -> tuple[bool, bool]:
    """(exists, is a directory) of a path on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False, False
    return True, fs.getFileStatus(hadoop_path).isDirectory()


def _record_folders(spark: SparkSession, root: str) -> list[str]:
    """The newest two folders of publish records; the first of all is ``root`` itself."""
    epochs = snapshots.folder_names(spark, f"{root.rstrip('/')}/{EPOCHS}")
    return [root, *(f"{root.rstrip('/')}/{EPOCHS}/{name}" for name in sorted(epochs))][-2:]


def records(spark: SparkSession, root: str) -> list[dict]:
    """The publish records from the last fold but one on; that fold covers all before it.

    The one before the last is needed when the batch that folded last is replayed.
    """
    return [r for folder in _record_folders(spark, root) for r in snapshots.records(spark, folder)]


def _commit(spark: SparkSession, root: str, batch_id: int, run: str, counts: dict[str, int]) -> None:
    """Publish an attempt; one that folded also begins the next folder of records."""
    folders = {_record_folders(spark, root)[-1]}
    if OWNERS_FOLD in counts:
        folders.add(f"{root.rstrip('/')}/{EPOCHS}/b{batch_id + 1:012d}")
    for folder in sorted(folders):  # a replayed fold finds its folder begun already
        snapshots.commit(spark, folder, run, counts)


def committed_runs(spark: SparkSession, root: str, found: list[dict] | None = None) -> list[str]:
    """The newest committed attempt of every batch in the publish records."""
    newest: dict[int, tuple[str, str]] = {}
    for r in records(spark, root) if found is None else found:
        key = (r["published_at"], r["run_id"])
        batch = _batch_of(r["run_id"])
        if batch not in newest or key > newest[batch]:
            newest[batch] = key
    return sorted(run for _, run in newest.values())


def _runs(spark: SparkSession, runs: list[str]) -> DataFrame:
    return spark.createDataFrame([(r,) for r in runs], "run string")


def _read(spark: SparkSession, root: str, part: str, schema: str) -> DataFrame:
    base = f"{root.rstrip('/')}/{part}"
    return spark.read.schema(f"{schema}, run string").option("basePath", base).parquet(base)


def _read_attempts(spark: SparkSession, root: str, part: str, schema: str, runs: list[str]):
    """Rows of ``part`` written by the given attempts, read from their folders only."""
    base = f"{root.rstrip('/')}/{part}"
    paths = [f"{base}/run={r}" for r in runs]
    if not paths:
        return spark.createDataFrame([], f"{schema}, run string")
    return spark.read.schema(f"{schema}, run string").option("basePath", base).parquet(*paths)


def _after_fold(found: list[dict], fold: str, runs: list[str]) -> tuple[str | None, list[str]]:
    """The newest of ``runs`` that wrote ``fold``, and the runs of later batches."""
    wanted = set(runs)
    made = [r["run_id"] for r in found if r["table_name"] == fold and r["run_id"] in wanted]
    if not made:
        return None, list(runs)
    newest = max(made)
    return newest, [r for r in runs if _batch_of(r) > _batch_of(newest)]


def _index_rows(spark: SparkSession, root: str, found: list[dict], runs: list[str]) -> DataFrame:
    """Run index rows of the given attempts: the newest fold among them plus later attempts."""
    fold, later = _after_fold(found, INDEX_FOLD, runs)
    rows = _read_attempts(spark, root, RUN_INDEX, RUN_INDEX_SCHEMA, later).drop("run")
    if fold is not None:
        path = f"{root.rstrip('/')}/{INDEX_FOLD}/run={fold}"
        rows = rows.unionByName(spark.read.schema(RUN_INDEX_SCHEMA).parquet(path))
    return rows


def _owner_rows(spark: SparkSession, root: str, found: list[dict], runs: list[str]) -> DataFrame:
    """``(repo, hot_run_id, owner)`` of the given attempts, through the newest fold among them."""
    fold, later = _after_fold(found, OWNERS_FOLD, runs)
    rows = _read_attempts(spark, root, OWNERS, OWNERS_SCHEMA, later).withColumnRenamed(
        "run", "owner"
    )
    if fold is not None:
        path = f"{root.rstrip('/')}/{OWNERS_FOLD}/run={fold}"
        rows = rows.unionByName(spark.read.schema(OWNERS_FOLD_SCHEMA).parquet(path))
    return rows


def _all_attempts(spark: SparkSession, root: str, found: list[dict], runs: list[str]) -> DataFrame:
    """``(run)``: the committed attempt of every batch so far, through the newest fold."""
    fold, later = _after_fold(found, ATTEMPTS_FOLD, runs)
    rows = _runs(spark, later)
    if fold is not None:
        path = f"{root.rstrip('/')}/{ATTEMPTS_FOLD}/run={fold}"
        folded = spark.read.schema(ATTEMPTS_SCHEMA).parquet(path)
        rows = rows.unionByName(folded.withColumnRenamed("attempt", "run"))
    return rows


def _folded_index(rows: DataFrame) -> DataFrame:
    return rows.groupBy("repo", "run_id").agg(
        F.min("first_fetch").alias("first_fetch"), F.min("first_batch").alias("first_batch")
    )


def _folded_owners(rows: DataFrame) -> DataFrame:
    return rows.groupBy("repo").agg(
        F.max_by("hot_run_id", "owner").alias("hot_run_id"),
        F.max_by("hot_pages", "owner").alias("hot_pages"),
        F.max("owner").alias("owner"),
    )


def process_batch(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    batch_id: int,
    max_pages: int = landings.MAX_PAGES,
    stamp: str = landings.LOAD_STAMP,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Fold one micro-batch of landings into the published raw issue table.

    Only the current run's pages up to ``max_pages`` decide a repository's
    rows, so each repository keeps them as its hot rows.  A touched
    repository is recomputed from its hot rows and the batch's landings when
    its current run is the one it already had or starts in this batch; only a
    run that started in an earlier batch and becomes current now is read back
    from the landing log, from the log buckets of those repositories alone.
    """
    run = attempt_id(batch_id)
    base = root.rstrip("/")
    read_part = F.col("page").between(1, max_pages) & (F.col("status") == landings.OK)
    log_schema = landings.ISSUE_PAGES_SCHEMA + ", bucket int"
    batch.withColumn("bucket", bucket_of(F.col("repo"))).write.mode("errorifexists").partitionBy(
        "bucket"
    ).parquet(f"{base}/{LOG}/run={run}")
    logged = spark.read.schema(log_schema).parquet(f"{base}/{LOG}/run={run}")
    touched = logged.select("repo").distinct()
    found = records(spark, root)
    earlier = [r for r in committed_runs(spark, root, found) if _batch_of(r) != batch_id]
    readable = earlier + [run]

    # Runs seen in this batch: first landing and first batch, for the current-run rule.
    batch_runs = logged.groupBy("repo", "run_id").agg(
        F.min("fetched_at").alias("first_fetch"),
        F.lit(batch_id).cast("bigint").alias("first_batch"),
    )
    counts = {RUN_INDEX: write_table(root, RUN_INDEX, batch_runs, run)}
    index = _folded_index(
        _index_rows(spark, root, found, readable).join(touched, "repo", "left_semi")
    )
    current = index.groupBy("repo").agg(
        F.max_by(F.struct("run_id", "first_batch"), F.struct("first_fetch", "run_id")).alias("c")
    ).select("repo", "c.run_id", "c.first_batch")
    previous = _folded_owners(
        _owner_rows(spark, root, found, earlier).join(touched, "repo", "left_semi")
    ).withColumnRenamed("owner", "hot_attempt")
    # Hot rows kept up to a smaller page limit, as before a restart, lack pages that the log has.
    has_pages = (F.col("hot_run_id") == F.col("run_id")) & (F.col("hot_pages") >= max_pages)
    source = (
        F.when(F.col("first_batch") == batch_id, F.lit("batch"))
        .when(has_pages, F.lit("hot"))
        .otherwise(F.lit("log"))
    )
    counts[PLAN] = write_table(
        root, PLAN, current.join(previous, "repo", "left").withColumn("source", source), run
    )
    plan = spark.read.parquet(f"{base}/{PLAN}/run={run}")

    def keys(kind: str) -> DataFrame:
        return plan.where(F.col("source") == kind).select("repo", "run_id")

    not_from_log = plan.where(F.col("source") != "log").select("repo", "run_id")
    from_batch = logged.where(read_part).join(not_from_log, ["repo", "run_id"], "left_semi")
    # Attempts holding the hot rows to carry forward: usually just the previous batch.
    carried = plan.where(F.col("source") == "hot").select("hot_attempt").distinct()
    hot_attempts = [r["hot_attempt"] for r in carried.collect()]
    from_hot = _read_attempts(spark, root, HOT, landings.ISSUE_PAGES_SCHEMA, hot_attempts).join(
        keys("hot"), ["repo", "run_id"], "left_semi"
    )
    # At most BUCKETS values: the log buckets of repositories whose run is read back.
    read_back = plan.where(F.col("source") == "log").select(bucket_of(F.col("repo")).alias("b"))
    log_buckets = [r["b"] for r in read_back.distinct().collect()]
    if log_buckets:
        from_log = (
            _read(spark, root, LOG, log_schema)
            .where(F.col("bucket").isin(log_buckets))
            .join(_all_attempts(spark, root, found, readable), "run", "left_semi")
            .where(read_part)
            .join(keys("log"), ["repo", "run_id"], "left_semi")
        )
    else:
        from_log = spark.createDataFrame([], landings.ISSUE_PAGES_SCHEMA)
    columns = [c.split()[0] for c in landings.ISSUE_PAGES_SCHEMA.split(", ")]
    hot = (
        from_batch.select(*columns)
        .unionByName(from_hot.select(*columns))
        .unionByName(from_log.select(*columns))
    )
    counts[HOT] = write_table(root, HOT, hot, run)
    issues, bad = landings.issue_snapshot(
        spark.read.schema(landings.ISSUE_PAGES_SCHEMA).parquet(f"{base}/{HOT}/run={run}"),
        max_pages,
        stamp,
    )
    outputs = {
        CONTRIB: issues,
        QUARANTINE: bad,
        OWNERS: plan.select(
            "repo", F.col("run_id").alias("hot_run_id"), F.lit(max_pages).alias("hot_pages")
        ),
    }
    counts.update({part: write_table(root, part, df, run) for part, df in outputs.items()})
    if (batch_id + 1) % compact_every == 0:
        counts[INDEX_FOLD] = write_table(
            root, INDEX_FOLD, _folded_index(_index_rows(spark, root, found, readable)), run
        )
        counts[OWNERS_FOLD] = write_table(
            root, OWNERS_FOLD, _folded_owners(_owner_rows(spark, root, found, readable)), run
        )
        attempts = _all_attempts(spark, root, found, readable).withColumnRenamed("run", "attempt")
        counts[ATTEMPTS_FOLD] = write_table(root, ATTEMPTS_FOLD, attempts, run)
    _commit(spark, root, batch_id, run, counts)


def _owners(spark: SparkSession, root: str, found: list[dict], runs: list[str]) -> DataFrame:
    """``(repo, run)``: the latest committed batch that touched each repository."""
    return (
        _owner_rows(spark, root, found, runs).groupBy("repo").agg(F.max("owner").alias("run"))
    )


def published_issues(spark: SparkSession, root: str) -> DataFrame:
    """The current raw issue table: each repository's rows from its latest batch."""
    found = records(spark, root)
    runs = committed_runs(spark, root, found)
    if not runs:
        return spark.createDataFrame([], RAW_ISSUE_SCHEMA)
    return (
        _read(spark, root, CONTRIB, RAW_ISSUE_SCHEMA)
        .join(_owners(spark, root, found, runs), ["repo", "run"], "left_semi")
        .select(*landings.ISSUE_COLUMNS)
    )


def published_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Current quarantine records of the stream, one per rejected repository."""
    found = records(spark, root)
    runs = committed_runs(spark, root, found)
    if not runs:
        return spark.createDataFrame([], landings.QUARANTINE_SCHEMA)
    return (
        _read(spark, root, QUARANTINE, landings.QUARANTINE_SCHEMA)
        .join(_owners(spark, root, found, runs), ["repo", "run"], "left_semi")
        .select("source", "repo", "run_id", "page", "reason")
    )


def start(
    spark: SparkSession,
    source: str,
    root: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    max_pages: int = landings.MAX_PAGES,
    stamp: str = landings.LOAD_STAMP,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the ingest stream over landed Parquet files under ``source``.

    ``source`` is a folder that landings are added to as new files; a single
    file is streamed as the one file of its folder with that name.  ``root``
    holds the landing log, the published table and the stream's checkpoint;
    restarting with the same ``root`` resumes where it stopped.
    With ``available_now`` the stream processes what has landed and stops.
    """
    reader = spark.readStream.schema(landings.ISSUE_PAGES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    exists, is_dir = _status(spark, source)
    if exists and not is_dir:
        parent, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        source = parent
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(
            spark, root, batch, batch_id, max_pages, stamp, compact_every
        )
    ).option("checkpointLocation", os.path.join(root, "checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="1 minute")
    return writer.start()
