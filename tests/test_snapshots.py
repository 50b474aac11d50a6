"""Publish records stay exact and cheap to read after many publishes."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from issuelens.sources import snapshots


def _files(root):
    return sorted(os.listdir(os.path.join(root, snapshots.MANIFEST)))


def test_compacted_records_are_exact_and_bounded(spark):
    root = tempfile.mkdtemp(prefix="manifests-")
    runs = [f"2027010{d}T000000{i:06d}-run" for d in range(1, 4) for i in range(50)]
    for i, run in enumerate(runs):
        snapshots.commit(spark, root, run, {"issues": i, "repos": 2 * i})

    found = snapshots.records(spark, root)
    assert sorted((r["run_id"], r["table_name"], r["row_count"]) for r in found) == sorted(
        [(run, "issues", i) for i, run in enumerate(runs)]
        + [(run, "repos", 2 * i) for i, run in enumerate(runs)]
    )
    assert snapshots.current_run(spark, root, "issues") == runs[-1]

    covered, _, uncovered = snapshots._scan(spark, root)
    assert len(uncovered) < snapshots.COMPACT_EVERY
    assert covered | set(uncovered) == {f"{run}.json" for run in runs}
    assert any(name.startswith(snapshots.COMPACTED) for name in _files(root))


def test_manifest_missing_from_the_compacted_file_is_still_read(spark):
    root = tempfile.mkdtemp(prefix="manifests-")
    runs = [f"20270102T000000{i:06d}-run" for i in range(snapshots.COMPACT_EVERY)]
    for run in runs:
        snapshots.commit(spark, root, run, {"issues": 1})
    # A load whose id sorts first but whose record lands after the compaction.
    late = "20270101T000000000000-late"
    with open(os.path.join(root, snapshots.MANIFEST, f"{late}.json"), "w") as out:
        record = {"run_id": late, "table_name": "issues", "row_count": 7,
                  "published_at": dt.datetime.now(dt.timezone.utc).isoformat()}
        out.write(json.dumps(record) + "\n")

    found = snapshots.records(spark, root)
    assert sorted(r["run_id"] for r in found) == sorted(runs + [late])
    assert snapshots.current_run(spark, root, "issues") == late


def test_widest_compacted_file_is_read(spark):
    root = tempfile.mkdtemp(prefix="manifests-")
    runs = [f"b{i:012d}-a{i:012x}" for i in range(3 * snapshots.COMPACT_EVERY)]
    for run in runs:
        snapshots.commit(spark, root, run, {"issues": 1})
    compacted = [n for n in _files(root) if n.startswith(snapshots.COMPACTED)]
    assert len(compacted) == 3
    covered, found, uncovered = snapshots._scan(spark, root)
    assert len(covered) == 3 * snapshots.COMPACT_EVERY and uncovered == []
    assert sorted(r["run_id"] for r in found) == runs
