"""The streaming ingest ends with the batch ingest's table, across stops and restarts."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import rows
from issuelens.operators import landings
from issuelens.streaming import issue_pages
from test_ingest import made_up_pages


def land(folder, pages, name):
    """Write landings as one new Parquet file, as an uploader would."""
    cols = list(zip(*pages))
    table = pa.table(
        {
            "run_id": pa.array(cols[0], pa.int64()),
            "repo": pa.array(cols[1], pa.string()),
            "page": pa.array(cols[2], pa.int32()),
            "fetched_at": pa.array(cols[3], pa.timestamp("us", tz="UTC")),
            "status": pa.array(cols[4], pa.int32()),
            "body": pa.array(cols[5], pa.string()),
        }
    )
    pq.write_table(table, os.path.join(folder, name))


def run(spark, source, root, files_per_batch=None, compact_every=issue_pages.COMPACT_EVERY):
    q = issue_pages.start(
        spark, source, root, files_per_batch=files_per_batch, compact_every=compact_every
    )
    q.awaitTermination()
    assert q.exception() is None


@pytest.mark.parametrize("compact_every", [issue_pages.COMPACT_EVERY, 2])
def test_stream_matches_batch_across_restarts(spark, compact_every):
    pages = made_up_pages()
    random.Random(7).shuffle(pages)
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(scratch, "landed")
    root = os.path.join(scratch, "out")
    os.makedirs(source)
    # First stop: only the first third has landed, in batches of one file.
    for i, p in enumerate(pages[:7]):
        land(source, [p], f"part{i:03d}.parquet")
    run(spark, source, root, files_per_batch=1, compact_every=compact_every)
    # Restart after more landings, in a few larger files.
    for i in range(7, len(pages), 5):
        land(source, pages[i : i + 5], f"part{i:03d}.parquet")
    run(spark, source, root, files_per_batch=2, compact_every=compact_every)
    # A restart with nothing new changes nothing.
    run(spark, source, root, compact_every=compact_every)
    want_issues, want_bad = landings.issue_snapshot(
        spark.createDataFrame(pages, landings.ISSUE_PAGES_SCHEMA)
    )
    assert rows(issue_pages.published_issues(spark, root).collect()) == rows(want_issues.collect())
    assert rows(issue_pages.published_quarantine(spark, root).collect()) == rows(
        want_bad.collect()
    )


def test_replayed_batch_is_idempotent(spark):
    pages = made_up_pages()
    root = tempfile.mkdtemp(prefix="stream-replay-")
    df = spark.createDataFrame(pages, landings.ISSUE_PAGES_SCHEMA)
    issue_pages.process_batch(spark, root, df, 0)
    issue_pages.process_batch(spark, root, df, 0)
    want, _ = landings.issue_snapshot(df)
    assert rows(issue_pages.published_issues(spark, root).collect()) == rows(want.collect())


def test_uncommitted_attempt_is_ignored(spark):
    from issuelens.sources.snapshots import write_table

    pages = made_up_pages()
    root = tempfile.mkdtemp(prefix="stream-partial-")
    df = spark.createDataFrame(pages, landings.ISSUE_PAGES_SCHEMA)
    issue_pages.process_batch(spark, root, df, 0)
    want = rows(issue_pages.published_issues(spark, root).collect())
    # A later attempt that wrote its rows but stopped before committing.
    stray, _ = landings.issue_snapshot(df.where("repo = 'a/a'"))
    run = issue_pages.attempt_id(1)
    write_table(root, issue_pages.CONTRIB, stray.limit(1), run)
    write_table(root, issue_pages.OWNERS, spark.createDataFrame([("a/a",)], "repo string"), run)
    assert rows(issue_pages.published_issues(spark, root).collect()) == want


@pytest.mark.parametrize("compact_every", [issue_pages.COMPACT_EVERY, 1, 2])
def test_run_that_becomes_current_later_is_read_back(spark, compact_every):
    from test_ingest import body, issue, t

    # Made-up landings of one repository, arriving in three batches.
    r1_late = (1, "x/x", 1, t(100), 200, body(issue(1)))
    r2 = (2, "x/x", 2, t(50), 200, body(issue(2)))
    r2_first = (2, "x/x", 1, t(55), 200, body(issue(3)))
    r1_early = (1, "x/x", 2, t(10), 200, body(issue(4)))
    batches = [[r1_late], [r2, r2_first], [r1_early]]
    root = tempfile.mkdtemp(prefix="stream-reorder-")
    for i, landed in enumerate(batches):
        issue_pages.process_batch(
            spark,
            root,
            spark.createDataFrame(landed, landings.ISSUE_PAGES_SCHEMA),
            i,
            compact_every=compact_every,
        )
    everything = spark.createDataFrame(
        [p for b in batches for p in b], landings.ISSUE_PAGES_SCHEMA
    )
    want, _ = landings.issue_snapshot(everything)
    assert rows(issue_pages.published_issues(spark, root).collect()) == rows(want.collect())
    sources = {r["source"] for r in spark.read.parquet(os.path.join(root, "plan")).collect()}
    assert sources == {"batch", "hot", "log"}


def test_folds_bound_what_a_batch_reads(spark):
    from test_ingest import body, issue, t

    # Made-up landings: one new run of one of three repositories per batch.
    repos = ["p/p", "q/q", "r/r"]
    batches = [
        [(b + 1, repos[b % 3], 1, t(10 * b), 200, body(issue(b + 1)))] for b in range(7)
    ]
    # A late landing of an old run, fetched before the newest run of its repository.
    batches.append([(1, "p/p", 2, t(-5), 200, body(issue(99)))])
    root = tempfile.mkdtemp(prefix="stream-folds-")
    for i, landed in enumerate(batches):
        issue_pages.process_batch(
            spark,
            root,
            spark.createDataFrame(landed, landings.ISSUE_PAGES_SCHEMA),
            i,
            compact_every=3,
        )
    everything = spark.createDataFrame(
        [p for b in batches for p in b], landings.ISSUE_PAGES_SCHEMA
    )
    want, _ = landings.issue_snapshot(everything)
    assert rows(issue_pages.published_issues(spark, root).collect()) == rows(want.collect())
    found = issue_pages.records(spark, root)
    runs = issue_pages.committed_runs(spark, root, found)
    fold, later = issue_pages._after_fold(found, issue_pages.OWNERS_FOLD, runs)
    assert fold is not None and len(later) < 3
    # Of eight batches, the records since the last fold but one are read.
    assert len(runs) == 6
    # A replay of the batch that folded last finds what the fold before it covers.
    landed = spark.createDataFrame(batches[5], landings.ISSUE_PAGES_SCHEMA)
    short = tempfile.mkdtemp(prefix="stream-refold-")
    for i, own in enumerate([*batches[:6], batches[5]]):
        landed = spark.createDataFrame(own, landings.ISSUE_PAGES_SCHEMA)
        issue_pages.process_batch(spark, short, landed, min(i, 5), compact_every=3)
    want, _ = landings.issue_snapshot(
        spark.createDataFrame([p for b in batches[:6] for p in b], landings.ISSUE_PAGES_SCHEMA)
    )
    assert rows(issue_pages.published_issues(spark, short).collect()) == rows(want.collect())


def test_a_larger_page_limit_reads_back_the_pages_it_lacks(spark):
    from test_ingest import body, issue, t

    # Made-up landings of one run: two pages under a limit of one, then a third under three.
    pages = [(1, "x/x", p, t(p), 200, body(issue(p))) for p in (1, 2, 3)]
    root = tempfile.mkdtemp(prefix="stream-limit-")
    for i, (landed, limit) in enumerate([(pages[:2], 1), (pages[2:], 3)]):
        batch = spark.createDataFrame(landed, landings.ISSUE_PAGES_SCHEMA)
        issue_pages.process_batch(spark, root, batch, i, max_pages=limit)
    assert sorted(r.id for r in issue_pages.published_issues(spark, root).collect()) == [1, 2, 3]
