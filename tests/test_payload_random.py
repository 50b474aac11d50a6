"""Randomised landings: the Spark payload rules against the plain-Python statement."""

from __future__ import annotations

import datetime as _dt
import json
import random

import pytest
from pyspark.sql import functions as F

import brute_landings as B
from helpers import rows
from issuelens.operators import landings

KEYS = ["id", "number", "title", "state", "created_at", "closed_at", "labels", "comments"]


def random_item(rnd: random.Random, i: int):
    # Made-up issue item with random damage.
    if rnd.random() < 0.02:
        return rnd.choice([None, 3, "text", [1, 2]])
    item = {
        "id": i,
        "number": i % 97,
        "title": rnd.choice([" a\t", "ünï 🐛", "", "x" * 50]),
        "state": rnd.choice(["open", "closed", "CLOSED", None]),
        "user": rnd.choice([{"login": f"u{i % 5}"}, {}, None, {"login": None}, "absent"]),
        "labels": rnd.choice(
            [[], [{"name": "bug"}, {"name": "Bug"}], [{"color": "x"}], None, [{"name": None}], ["bug"]]
        ),
        "comments": rnd.randint(0, 9),
        "created_at": rnd.choice(["2026-01-02T03:04:05Z", "2025-05-05T10:00:00-05:00", None]),
        "closed_at": rnd.choice([None, "2026-02-02T00:00:00.123Z"]),
    }
    if item["user"] == "absent":
        del item["user"]
    for key in KEYS:
        if rnd.random() < 0.03:
            del item[key]
    roll = rnd.random()
    if roll < 0.1:
        item["pull_request"] = rnd.choice([{"url": "u"}, {}, None])
    elif roll < 0.15:
        item["meta"] = {"pull_request": {}}
    return item


def random_pages(seed: int, n_runs: int = 12):
    rnd = random.Random(seed)
    pages = []
    t0 = _dt.datetime(2026, 12, 1)
    counter = 0
    for run in range(n_runs):
        repo = f"o/r{run % 5}"
        start = t0 + _dt.timedelta(hours=rnd.randint(0, 48))
        for page in range(1, rnd.randint(1, 5) + 1):
            items = []
            for _ in range(rnd.choice([0, 1, 3, 8])):
                counter += 1
                items.append(random_item(rnd, counter))
            body = json.dumps(items)
            roll = rnd.random()
            if roll < 0.05:
                body = body[: max(1, len(body) // 2)]
            elif roll < 0.08:
                body = '{"message": "not a list"}'
            status = 502 if rnd.random() < 0.08 else 200
            when = start + _dt.timedelta(seconds=page)
            pages.append((1000 + run, repo, page, when, status, body))
            if rnd.random() < 0.15:
                pages.append((1000 + run, repo, page, when, status, body))
            if rnd.random() < 0.1:
                later = when + _dt.timedelta(hours=1)
                pages.append((1000 + run, repo, page, later, 200, json.dumps(items[:1])))
    return pages


def micros(df):
    return df.withColumn("fetched_at", F.unix_micros("fetched_at"))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_landings(spark, seed):
    pages = random_pages(seed)
    df = spark.createDataFrame(pages, landings.ISSUE_PAGES_SCHEMA)
    raw = [dict(zip(["run_id", "repo", "page", "fetched_at", "status", "body"], p)) for p in pages]
    assert rows(micros(landings.extract_items(df)).collect()) == rows(B.extract(raw))
    assert rows(micros(landings.payload_violations(df)).collect()) == rows(B.payload_violations(raw))
    assert rows(landings.cut_pages(df).collect()) == rows(B.page_cutoff(raw))
    issues, bad = landings.issue_snapshot(df)
    want_issues, want_bad = B.issue_ingest(raw)
    assert rows(issues.collect()) == rows(want_issues)
    assert rows(bad.collect()) == rows(want_bad)
    assert rows(landings.recent_items(df, n=7).collect()) == rows(B.recent_issues(raw, n=7))
