"""Landed-response jobs against a plain-Python statement of the same rules."""

from __future__ import annotations

import datetime as _dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute_landings as B
from helpers import rows
from issuelens.operators import landings
from issuelens.plans import ingest

T0 = _dt.datetime(2026, 12, 1, 10, 0, 0)


def t(minutes: float) -> _dt.datetime:
    return T0 + _dt.timedelta(minutes=minutes)


def issue(i, **over):
    # Made-up issue object in the tracker's response shape.
    base = {
        "id": i,
        "number": i % 1000,
        "html_url": f"https://tracker.invalid/x/{i}",
        "title": f" title {i}\t",
        "state": "open" if i % 2 else "closed",
        "locked": False,
        "user": {"login": f"user{i % 3}", "type": "User"},
        "labels": [{"name": "bug", "color": "f00"}, {"name": "Bug", "color": "0f0"}],
        "comments": i % 7,
        "created_at": f"2026-11-{(i % 28) + 1:02d}T0{i % 10}:00:00Z",
        "closed_at": None,
        "body": "text " * (i % 5),
    }
    base.update(over)
    for k in [k for k, v in over.items() if v is DROP]:
        del base[k]
    return base


DROP = object()


def body(*items) -> str:
    return json.dumps(list(items), ensure_ascii=False)


def made_up_pages():
    """Test-built landings covering the dirty cases of real responses."""
    pr = issue(9001, pull_request={"url": "u"})
    pr_null = issue(9002, pull_request=None)
    pr_empty = issue(9003, pull_request={})
    nested = issue(9004, meta={"pull_request": {"url": "u"}})
    return [
        # repo a: two runs; the second started later and is current.
        (1, "a/a", 1, t(0), 200, body(issue(1), issue(2))),
        (2, "a/a", 1, t(60), 502, '{"message": "Bad Gateway"}'),
        (2, "a/a", 1, t(61), 200, body(issue(3), pr, pr_null, pr_empty, nested)),
        (2, "a/a", 2, t(62), 200, body(issue(4), issue(4), issue(5, user=None))),
        (2, "a/a", 2, t(62), 200, body(issue(4), issue(4), issue(5, user=None))),
        (2, "a/a", 3, t(63), 200, body(issue(6, user={}), issue(7, user=DROP))),
        (2, "a/a", 4, t(64), 200, body(issue(8))),
        # repo b: a page restarted an hour later; page 2 empty stops the scan.
        (3, "b/b", 1, t(0), 200, body(issue(10))),
        (3, "b/b", 1, t(60), 200, body(issue(11), issue(12, closed_at=DROP))),
        (3, "b/b", 2, t(61), 200, "[]"),
        (3, "b/b", 3, t(62), 200, body(issue(13))),
        # repo c: an item lacks closed_at on a read page, so the repo is quarantined.
        (4, "c/c", 1, t(5), 200, body(issue(20), issue(21, closed_at=DROP))),
        # repo d: a truncated body on page 2.
        (5, "d/d", 1, t(5), 200, body(issue(30))),
        (5, "d/d", 2, t(6), 200, body(issue(31))[:40]),
        # repo e: page 2 never succeeded, so page 3 is not read even if it is bad.
        (6, "e/e", 1, t(5), 200, body(issue(40), issue(41))),
        (6, "e/e", 2, t(6), 502, "oops"),
        (6, "e/e", 3, t(7), 200, body(issue(42, labels=None))),
        # repo f: a label without name and a null labels value, on page 1.
        (7, "f/f", 1, t(5), 200, body(issue(50, labels=[{"color": "x"}]), issue(51, labels=None))),
        # repo g: a body that is an array but holds a non-object.
        (8, "g/g", 1, t(5), 200, '[{"id": 1}, 3]'),
        # repo h: first page empty, so nothing is read.
        (9, "h/h", 1, t(5), 200, "[ ]"),
        # repo i: two runs starting at the same time; the larger id is current.
        (10, "i/i", 1, t(5), 200, body(issue(60))),
        (11, "i/i", 1, t(5), 200, body(issue(61), issue(62, title="  ünïcødé 🐛 "))),
    ]


@pytest.fixture(scope="module")
def made_up(spark):
    pages = made_up_pages()
    df = spark.createDataFrame(pages, landings.ISSUE_PAGES_SCHEMA)
    as_dicts = [dict(zip(["run_id", "repo", "page", "fetched_at", "status", "body"], p)) for p in pages]
    return df, as_dicts


def with_micros(df, col="fetched_at"):
    return df.withColumn(col, F.unix_micros(col))


def test_issue_extract_made_up(made_up):
    df, raw = made_up
    got = with_micros(landings.extract_items(df))
    assert rows(got.collect()) == rows(B.extract(raw))


def test_payload_violations_made_up(made_up):
    df, raw = made_up
    got = with_micros(landings.payload_violations(df))
    want = B.payload_violations(raw)
    assert rows(got.collect()) == rows(want)
    keys = {r[-1] for r in want}
    assert {"closed_at", "labels", "labels.name"} <= keys


def test_page_cutoff_and_source_made_up(made_up):
    df, raw = made_up
    assert rows(landings.cut_pages(df).collect()) == rows(B.page_cutoff(raw))
    got = with_micros(landings.page_index(df)).select(
        "run_id", "repo", "page", "landings", "fetched_at", "n_items"
    )
    assert rows(got.collect()) == rows(B.paged_source(raw))


def test_issue_ingest_made_up(made_up):
    df, raw = made_up
    issues, bad = landings.issue_snapshot(df)
    want_rows, want_bad = B.issue_ingest(raw)
    assert rows(issues.collect()) == rows(want_rows)
    assert rows(bad.collect()) == rows(want_bad)
    reasons = {(r[1], r[4]) for r in want_bad}
    assert ("c/c", "missing_key") in reasons and ("d/d", "invalid_body") in reasons
    assert ("e/e", "missing_key") not in reasons
    # the null pull_request and the empty one are dropped; the nested one stays
    ids = {r[0] for r in want_rows}
    assert 9004 in ids and not ids & {9001, 9002, 9003}


def test_recent_issues_made_up(made_up):
    df, raw = made_up
    assert rows(landings.recent_items(df, n=3).collect()) == rows(B.recent_issues(raw, n=3))
    assert rows(landings.recent_items(df).collect()) == rows(B.recent_issues(raw))


def test_repo_ingest_made_up(spark):
    good = {
        "id": 1,
        "node_id": "n",
        "name": "a",
        "full_name": "Own/a",
        "private": False,
        "stargazers_count": 5,
        "forks_count": 1,
        "language": None,
        "open_issues_count": 2,
        "created_at": "2020-01-01T00:00:00Z",
        "topics": [],
    }
    newer = dict(good, stargazers_count=7)
    lacking = {k: v for k, v in good.items() if k != "forks_count"}
    # Made-up repository responses.
    bodies = [
        ("own/a", t(0), 200, json.dumps(good)),
        ("own/a", t(5), 200, json.dumps(newer, indent=1)),
        ("own/a", t(9), 502, "<html>bad gateway</html>"),
        ("own/b", t(0), 404, '{"message": "Not Found"}'),
        ("own/c", t(0), 200, json.dumps(lacking)),
        ("own/d", t(0), 200, json.dumps(good)[:30]),
        ("own/e", t(0), 200, json.dumps(dict(good, id=2, full_name="own/e"))),
        ("own/e", t(0), 200, json.dumps(dict(good, id=2, full_name="own/e"))),
    ]
    df = spark.createDataFrame(bodies, landings.REPO_BODIES_SCHEMA)
    raw = [dict(zip(["repo", "fetched_at", "status", "body"], b)) for b in bodies]
    repos, bad = landings.repo_snapshot(df)
    want_rows, want_bad = B.repo_ingest(raw)
    assert rows(repos.collect()) == rows(want_rows)
    assert rows(bad.collect()) == rows(want_bad)
    assert {r[4] for r in want_bad} == {"no_success", "missing_key", "invalid_body"}


def table_dicts(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_landing_jobs_on_tables(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pages = table_dicts(data_dir, "issue_pages")
    assert rows(with_micros(ingest.issue_extract(spark, data_dir)).collect()) == rows(
        B.extract(pages)
    )
    assert rows(with_micros(ingest.payload_violations(spark, data_dir)).collect()) == rows(
        B.payload_violations(pages)
    )
    assert rows(ingest.page_cutoff(spark, data_dir).collect()) == rows(B.page_cutoff(pages))
    assert rows(with_micros(ingest.paged_source(spark, data_dir)).collect()) == rows(
        B.paged_source(pages)
    )
    assert rows(ingest.recent_issues(spark, data_dir).collect()) == rows(B.recent_issues(pages))
    want_issues, want_bad_issues = B.issue_ingest(pages)
    assert rows(ingest.issue_ingest(spark, data_dir).collect()) == rows(want_issues)
    want_repos, want_bad_repos = B.repo_ingest(table_dicts(data_dir, "repo_bodies"))
    assert rows(ingest.repo_ingest(spark, data_dir).collect()) == rows(want_repos)
    assert rows(ingest.ingest_quarantine(spark, data_dir).collect()) == rows(
        want_bad_issues + want_bad_repos
    )


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_page_jobs_match_sql(spark, data_root, folder):
    from helpers import duck

    data_dir = os.path.join(data_root, folder)
    assert rows(ingest.paged_source(spark, data_dir).collect()) == rows(
        duck(data_dir, ingest.PAGED_SOURCE_SQL)
    )
    assert rows(ingest.page_cutoff(spark, data_dir).collect()) == rows(
        duck(data_dir, ingest.PAGE_CUTOFF_SQL)
    )
