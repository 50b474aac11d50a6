"""Merging loads into a table of buckets rewrites what they touch and nothing else."""

from __future__ import annotations

import os

import pytest

from helpers import rows
from issuelens.operators import merge
from issuelens.plans import current
from issuelens.sources import buckets

ISSUES = (
    "id long, repo string, number long, title string, state string, author_login string, created_at string,"
    " closed_at string, labels array<string>, comments long, loaded_at string"
)


def issue(i: int, load: str | None, comments: int = 0, repo: str | None = "a/a"):
    return (i, repo, i, f"t{i}", "open", "u", None, None, ["x"], comments, load)


def stored(folder) -> set[str]:
    return {os.path.join(at, f) for at, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


@pytest.fixture
def merged(spark, tmp_path):
    table = buckets.BucketTable(spark, str(tmp_path), "issues", merge.ISSUE_KEY)

    def run(loads):
        raw = spark.createDataFrame(loads, ISSUES)
        return table.merge_loads(raw, "loaded_at", merge.current_issues)

    return run


def test_only_touched_buckets_are_rewritten(spark, tmp_path, merged):
    first = [issue(i, "2026-12-01T00:00:00Z") for i in range(200)]
    assert merged(first).count() == 200
    before = stored(tmp_path)
    assert merged(first).count() == 200 and stored(tmp_path) == before

    second = [*first, issue(7, "2026-12-02T00:00:00Z", comments=5)]
    got = merged(second)
    assert rows(got.collect()) == rows(merge.current_issues(spark.createDataFrame(second, ISSUES)).collect())
    assert len(stored(tmp_path) - before) == 1
    assert {os.path.basename(os.path.dirname(f)).split("=")[1] for f in got.inputFiles()} == {
        str(b) for b in range(buckets.LEAST_BUCKETS)
    }


def test_changed_late_and_unstamped_loads_are_merged(merged):
    newest = issue(1, "2026-12-03T00:00:00Z", comments=3)
    assert merged([newest]).count() == 1
    late = issue(1, "2026-12-01T00:00:00Z", comments=9)
    got = merged([newest, late, issue(2, None), issue(None, None), issue(3, None, repo=None)])
    assert sorted((r.id, r.comments) for r in got.collect()) == [(1, 3), (2, 0)]
    changed = issue(1, "2026-12-03T00:00:00Z", comments=4)
    assert sorted((r.id, r.comments) for r in merged([changed]).collect()) == [(1, 4), (2, 0)]


def test_a_table_that_outgrows_its_buckets_is_dealt_anew(spark, merged, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 10)
    first = [issue(i, "2026-12-01T00:00:00Z") for i in range(40)]
    assert merged(first).count() == 40
    more = [issue(i, "2026-12-02T00:00:00Z") for i in range(20, 900)]
    got = merged([*first, *more])
    assert sorted(r.id for r in got.collect()) == list(range(900))
    assert len({os.path.dirname(f) for f in got.inputFiles()}) > 4 * buckets.LEAST_BUCKETS


def test_an_empty_table_stays_empty(merged):
    assert merged([]).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_current_tables_match_a_merge_of_all_loads(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    for job, operator, source in (
        (current.current_issues, merge.current_issues, "issue_rows"),
        (current.current_repos, merge.current_repos, "repo_rows"),
    ):
        whole = operator(spark.read.parquet(f"{data_dir}/{source}.parquet"))
        first = job(spark, data_dir)
        assert rows(first.collect()) == rows(whole.collect())
        assert set(job(spark, data_dir).inputFiles()) == set(first.inputFiles())
