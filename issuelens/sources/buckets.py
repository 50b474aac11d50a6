"""Tables in hash buckets, of which a merge rewrites only those that it touches.

Every bucket is a folder written by the run that changed it last.  A run also
writes a small state file beside its buckets: the run that holds each bucket, and a
digest of every load merged so far.  Publishing the run switches readers to
that state at once.  A merge compares the digests first, so loads that are
merged already are not merged again, and without new ones nothing is written.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from issuelens.sources.snapshots import (
    commit,
    current_record,
    new_run_id,
    read_text,
    run_path,
    write_text,
)

BUCKET = "bucket"
STATE = "_buckets.json"
# A new table has one bucket for so many rows; at four times as many it is dealt out anew.
ROWS_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 8


def load_digests(rows: DataFrame, load: str) -> dict[str, tuple[int, str]]:
    """Row count and digest of each load; a missing load time counts as an empty text.

    The digest does not depend on the order of rows.
    """
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).cast("string")
    by_load = rows.groupBy(F.coalesce(F.col(load), F.lit("")).alias("load"))
    return {at: (n, digest) for at, n, digest in by_load.agg(F.count(F.lit(1)), total).collect()}


class BucketTable:
    """One row per key, merged from loads that only ever add rows."""

    def __init__(self, spark: SparkSession, root: str, name: str, key: Sequence[str]) -> None:
        self.spark, self.root, self.name, self.key = spark, root, name, list(key)

    def _state(self) -> dict | None:
        newest = current_record(self.spark, self.root, self.name)
        if newest is None:
            return None
        return json.loads(read_text(self.spark, run_path(self.root, self.name, newest["run_id"]), STATE))

    def _read(self, state: dict, buckets: Collection[int] | None = None) -> DataFrame:
        paths = [
            f"{run_path(self.root, self.name, run)}/{BUCKET}={bucket}"
            for bucket, run in state["buckets"].items()
            if buckets is None or int(bucket) in buckets
        ]
        schema = StructType.fromJson(state["schema"])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def merge_loads(
        self, rows: DataFrame, load: str, merge: Callable[[DataFrame, DataFrame | None, str], DataFrame]
    ) -> DataFrame:
        """Merge the loads of ``rows`` that are new or changed; returns the whole table.

        ``merge`` gets the new rows, the rows held in the same buckets (None if there are
        none) and the name of the bucket column that both have.
        """
        state = self._state()
        digests = load_digests(rows, load)
        merged = state["loads"] if state else {}
        new = {at: n for at, (n, digest) in digests.items() if merged.get(at) != digest}
        if state and not new:
            return self._read(state)
        size = sum(new.values()) + (state["rows"] if state else 0)
        wanted = max(LEAST_BUCKETS, -(-size // ROWS_PER_BUCKET))
        count = state["count"] if state and wanted <= 4 * state["count"] else wanted
        dealt_anew = state is not None and count != state["count"]

        bucket = F.pmod(F.xxhash64(*self.key), F.lit(count)).cast("int").alias(BUCKET)
        is_new = F.col(load).isin([at for at in new if at])
        incoming = rows.where(is_new | F.col(load).isNull() if "" in new else is_new).select("*", bucket)
        # At most one number for each bucket.
        touched = {row[0] for row in incoming.select(BUCKET).distinct().collect()}
        held = None
        if state:
            held = self._read(state, None if dealt_anew else touched).select("*", bucket)

        run_id = new_run_id()
        path = run_path(self.root, self.name, run_id)
        seen = Observation()
        result = merge(incoming, held, BUCKET)
        result.observe(seen, F.count(F.lit(1)).alias("rows")).write.partitionBy(BUCKET).parquet(path)
        # Rows without a whole key were dealt a bucket, but are in none now.
        stored = self.spark.read.schema(f"{BUCKET} int").parquet(path) if seen.get["rows"] else None
        written = {str(row[0]) for row in stored.distinct().collect()} if stored is not None else set()
        kept = {} if dealt_anew or not state else state["buckets"]
        state = {
            "count": count,
            "rows": size,
            "buckets": {**kept, **dict.fromkeys(written, run_id)},
            "loads": {**merged, **{at: digest for at, (_, digest) in digests.items()}},
            "schema": result.drop(BUCKET).schema.jsonValue(),
        }
        write_text(self.spark, path, STATE, json.dumps(state))
        commit(self.spark, self.root, run_id, {self.name: int(seen.get["rows"])})
        return self._read(state)
