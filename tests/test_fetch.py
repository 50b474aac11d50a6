"""The fetch of configured repositories, repeated from landed responses."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest

from issuelens.plans import fetch, ingest
from issuelens.plans.normalise import tracked_repos

PAGES = "run_id bigint, repo string, page int, fetched_at timestamp, status int, body string"


def by_hand(entries, pages, bodies, max_pages=3):
    """The requests as a plain loop over the entries sends them."""

    def best(own):
        ok = [r for r in own if r.status == 200]
        return max(ok or own, key=lambda r: r.fetched_at, default=None)

    by_repo, repo_bodies = collections.defaultdict(list), collections.defaultdict(list)
    for r in pages:
        by_repo[r.repo].append(r)
    for r in bodies:
        repo_bodies[r.repo].append(r)
    out = []
    for e in entries:
        answer = best(repo_bodies[e.repo])
        found = (answer.status, answer.body) if answer else (None, None)
        out.append((e.list_id, e.position, 0, e.repo, f"/repos/{e.repo}", *found))
        firsts = {}
        for r in by_repo[e.repo]:
            firsts[r.run_id] = min(firsts.get(r.run_id, r.fetched_at), r.fetched_at)
        run = max(firsts, key=lambda k: (firsts[k], k), default=None)
        for page in range(1, max_pages + 1):
            answer = best([r for r in by_repo[e.repo] if r.run_id == run and r.page == page])
            found = (answer.status, answer.body) if answer else (200, "[]") if firsts else (None, None)
            out.append((e.list_id, e.position, page, e.repo, f"/repos/{e.repo}/issues", *found))
            try:
                empty = json.loads(found[1] or "0") == []
            except ValueError:
                empty = False
            if found[0] != 200 or empty:
                break
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_requests_match_a_plain_loop(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = by_hand(
        tracked_repos(spark, data_dir).collect(),
        ingest.issue_pages(spark, data_dir).collect(),
        ingest.repo_bodies(spark, data_dir).collect(),
    )
    assert sorted(map(tuple, fetch.tracked_fetch(spark, data_dir).collect()), key=str) == want


def test_stop_rules_and_the_ingest_of_what_landed(spark, tmp_path):
    """Responses are made up for the test."""
    at = [dt.datetime(2026, 12, 1, hour) for hour in range(6)]
    item = {k: None for k in ("id", "number", "title", "state", "created_at", "closed_at", "comments")}
    full = json.dumps([{**item, "id": 1, "labels": []}])
    pages = [
        (1, "a/a", 1, at[0], 200, "[]"),  # an older run
        (2, "a/a", 1, at[1], 200, full), (2, "a/a", 1, at[2], 502, "{}"), (2, "a/a", 3, at[1], 200, full),
        (3, "b/b", 1, at[1], 200, full), (3, "b/b", 2, at[1], 502, "no"), (3, "b/b", 2, at[2], 503, "down"),
        (4, "c/c", 1, at[1], 200, "not JSON"), (4, "c/c", 2, at[1], 200, "{}"), (4, "c/c", 3, at[1], 200, full),
    ]
    bodies = [("a/a", at[0], 200, "old"), ("a/a", at[1], 200, "new"), ("a/a", at[2], 404, "gone"), ("c/c", at[0], 404, "?")]
    lists = [(1, " a/a, b/b ,c/c,a/a,x/x", at[0]), (2, "B/b", at[0]), (3, " ,", at[0])]
    tables = {
        "issue_pages": (pages, PAGES),
        "repo_bodies": (bodies, "repo string, fetched_at timestamp, status int, body string"),
        "tracked_lists": (lists, "list_id bigint, repo_list string, set_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    folder = fetch.replay_fetch(spark, str(tmp_path))
    landed = ingest.issue_pages(spark, folder).orderBy("page").collect()
    got = collections.defaultdict(list)
    for r in landed:
        got[r.repo].append((r.page, r.status, r.body))
    assert got == {
        "a/a": [(1, 200, full)] * 2 + [(2, 200, "[]")] * 2,
        "b/b": [(1, 200, full), (2, 503, "down")],
        "c/c": [(1, 200, "not JSON"), (2, 200, "{}"), (3, 200, full)],
        "x/x": [(1, None, None)],
        "B/b": [(1, None, None)],
    }
    answers = {r.repo: (r.status, r.body) for r in ingest.repo_bodies(spark, folder).collect()}
    assert answers == {"a/a": (200, "new"), "b/b": (None, None), "c/c": (404, "?"), "x/x": (None, None), "B/b": (None, None)}
    issues = ingest.issue_ingest(spark, folder).collect()
    assert sorted((r.repo, r.id) for r in issues) == [("a/a", 1), ("b/b", 1)]
    rejected = {(r.source, r.repo): r.reason for r in ingest.ingest_quarantine(spark, folder).collect()}
    assert rejected[("issues", "c/c")] == "invalid_body"
    assert all(rejected[("repos", repo)] == "no_success" for repo in ("b/b", "c/c", "x/x", "B/b"))
