"""Published snapshot tables under a shared folder.

Each load writes its tables into fresh ``run=<id>`` folders and only then
adds one manifest file, holding a record per table, to ``_published``.  The
manifest file is written under a hidden name and renamed into place, so it
appears whole or not at all.  Readers take the newest published run of a
table, so a load that fails halfway leaves the previous snapshot readable,
and tables published together switch together.  Manifest files are a few
hundred bytes of bookkeeping and are read and written through the cluster's
file system API rather than as Spark jobs.

Every ``COMPACT_EVERY`` publishes a compacted file
(``compact-<files covered>-<run>.json``) gathers the records read so far
together with the names of the manifest files they came from.  Readers read
the compacted file covering the most files and then only
the manifest files it does not name, so a read opens a bounded number of
files however many loads (or stream batches) have published.  Naming the
covered files, rather than a cut-off run id, keeps this exact when loads
commit out of order.

Old runs stay readable, as a DataFrame may still read them.  A ``Replacement`` deletes
those that it wrote itself once they are superseded and nobody holds them;
``superseded_runs`` lists what earlier jobs have left.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_published"
COMPACTED = "compact-"
READERS = "_readers"
# Uncovered manifest files that trigger writing a new compacted file.
COMPACT_EVERY = 32
MANIFEST_SCHEMA = "run_id string, table_name string, row_count long, published_at timestamp"


def new_run_id() -> str:
    """Sortable, unique id of one load."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def run_path(root: str, table: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{table}/run={run_id}"


def write_table(root: str, name: str, df: DataFrame, run_id: str) -> int:
    """Write one table of a load into its run folder; returns the rows written."""
    seen = Observation(f"rows_{name}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
        run_path(root, name, run_id)
    )
    return int(seen.get["rows"])


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def commit(
    spark: SparkSession, root: str, run_id: str, counts: dict[str, int], note: dict | None = None
) -> None:
    """Publish the tables a load wrote, all at once; ``note`` is kept in their records."""
    stamp = _dt.datetime.now(_dt.timezone.utc).isoformat()
    text = "".join(
        json.dumps(
            {"run_id": run_id, "table_name": name, "row_count": int(n), "published_at": stamp}
            | ({"note": note} if note else {})
        )
        + "\n"
        for name, n in counts.items()
    )
    manifests = f"{root.rstrip('/')}/{MANIFEST}"
    write_text(spark, manifests, f"{run_id}.json", text)
    covered, found, uncovered = _scan(spark, root)
    if len(uncovered) >= COMPACT_EVERY:
        covers = sorted(covered | set(uncovered))
        body = {"covers": covers, "records": found}
        name = f"{COMPACTED}{len(covers):012d}-{run_id}.json"
        write_text(spark, manifests, name, json.dumps(body))


def write_text(spark: SparkSession, path: str, name: str, text: str) -> None:
    """Write a small file of the folder ``path`` under a hidden name and rename it into place."""
    jvm = spark.sparkContext._jvm
    fs, folder = _file_system(spark, path)
    fs.mkdirs(folder)
    hidden = jvm.org.apache.hadoop.fs.Path(folder, f".{name}.tmp")
    final = jvm.org.apache.hadoop.fs.Path(folder, name)
    out = fs.create(hidden, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(hidden, final):
        raise OSError(f"could not write {name} under {path}")


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it does not exist."""
    fs, folder = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []


def read_text(spark: SparkSession, path: str, name: str) -> str:
    """The text of a small file of the folder ``path``."""
    fs, file = _file_system(spark, f"{path}/{name}")
    return _read_text(spark, fs, file)


def _read_text(spark: SparkSession, fs, path) -> str:
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _scan(spark: SparkSession, root: str) -> tuple[set[str], list[dict], list[str]]:
    """(manifest files covered by the newest compacted file, every record, uncovered files)."""
    fs, folder = _file_system(spark, f"{root.rstrip('/')}/{MANIFEST}")
    if not fs.exists(folder):
        return set(), [], []
    manifests, compacted = {}, {}
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith(".") or not name.endswith(".json"):
            continue
        (compacted if name.startswith(COMPACTED) else manifests)[name] = status.getPath()
    covered: set[str] = set()
    found: list[dict] = []
    if compacted:
        body = json.loads(_read_text(spark, fs, compacted[max(compacted)]))
        covered = set(body["covers"])
        found = list(body["records"])
    uncovered = sorted(name for name in manifests if name not in covered)
    for name in uncovered:
        text = _read_text(spark, fs, manifests[name])
        found += [json.loads(line) for line in text.splitlines() if line.strip()]
    return covered, found, uncovered


def publish(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    run_id: str | None = None,
) -> tuple[str, dict[str, int]]:
    """Write every table of one load, then publish them together.

    Returns the run id and the rows written per table, counted while writing.
    """
    run_id = run_id or new_run_id()
    counts = {name: write_table(root, name, df, run_id) for name, df in tables.items()}
    commit(spark, root, run_id, counts)
    return run_id, counts


def records(spark: SparkSession, root: str) -> list[dict]:
    """Every publish record under ``root``, read from the manifest files."""
    return _scan(spark, root)[1]


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every publish record under ``root`` as a DataFrame."""
    rows = [
        (
            r["run_id"],
            r["table_name"],
            int(r["row_count"]),
            _dt.datetime.fromisoformat(r["published_at"]),
        )
        for r in records(spark, root)
    ]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def current_record(spark: SparkSession, root: str, table: str) -> dict | None:
    """The record of the newest published run of ``table``; None if there is none."""
    mine = [r for r in records(spark, root) if r["table_name"] == table]
    return max(
        mine,
        key=lambda r: (_dt.datetime.fromisoformat(r["published_at"]), r["run_id"]),
        default=None,
    )


def current_run(spark: SparkSession, root: str, table: str) -> str:
    """The newest published run of ``table``."""
    newest = current_record(spark, root, table)
    if newest is None:
        raise FileNotFoundError(f"no published run of {table} under {root}")
    return newest["run_id"]


def has_published(spark: SparkSession, root: str, table: str) -> bool:
    return any(r["table_name"] == table for r in records(spark, root))


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current snapshot of ``table``."""
    return spark.read.parquet(run_path(root, table, current_run(spark, root, table)))


def save_table(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Publish one table and return the run just written, as read back from storage."""
    run_id, _ = publish(spark, root, {name: df})
    return spark.read.parquet(run_path(root, name, run_id))


def superseded_runs(spark: SparkSession, root: str, table: str) -> list[str]:
    """Folders of older runs of ``table`` that are still in storage, for clean-up by its owner."""
    newest = current_run(spark, root, table)
    names = folder_names(spark, f"{root.rstrip('/')}/{table}")
    runs = {r["run_id"] for r in records(spark, root) if r["table_name"] == table} - {newest}
    return sorted(run_path(root, table, run) for run in runs if f"run={run}" in names)


def _holders(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{READERS}/{table}"


@contextmanager
def held_table(spark: SparkSession, root: str, table: str) -> Iterator[DataFrame]:
    """The current snapshot of ``table``, which no replacement deletes before the block ends.

    A reader that dies inside the block leaves its mark, and with it the copy.
    """
    jvm = spark.sparkContext._jvm
    fs, folder = _file_system(spark, _holders(root, table))
    while True:
        run = current_run(spark, root, table)
        mark = jvm.org.apache.hadoop.fs.Path(folder, f"{run}.{uuid.uuid4().hex}")
        fs.create(mark, False).close()
        # A replacement looks for marks after its commit, so a run that is still current is safe.
        if current_run(spark, root, table) == run:
            break
        fs.delete(mark, False)
    try:
        yield spark.read.parquet(run_path(root, table, run))
    finally:
        fs.delete(mark, False)


class Replacement:
    """Publishes one full copy of a table after the other and deletes the superseded ones.

    It only deletes copies that it wrote itself, and none that a reader holds; such
    a copy goes with a later replacement.
    """

    def __init__(self, spark: SparkSession, root: str, table: str) -> None:
        self.spark, self.root, self.table = spark, root, table
        self.written: list[str] = []

    def publish(self, df: DataFrame, note: dict | None = None) -> int:
        """Replace the table by ``df``; if that fails, the previous copy stays the current one."""
        run_id = new_run_id()
        try:
            rows = write_table(self.root, self.table, df, run_id)
        except Exception:
            self._delete(run_id)
            raise
        commit(self.spark, self.root, run_id, {self.table: rows}, note)
        held = self._held()
        spared = [run for run in self.written if run in held]
        for run in self.written:
            if run not in held:
                self._delete(run)
        self.written = [*spared, run_id]
        return rows

    def _held(self) -> set[str]:
        marks = folder_names(self.spark, _holders(self.root, self.table))
        return {mark.rsplit(".", 1)[0] for mark in marks}

    def _delete(self, run_id: str) -> None:
        fs, folder = _file_system(self.spark, run_path(self.root, self.table, run_id))
        fs.delete(folder, True)
