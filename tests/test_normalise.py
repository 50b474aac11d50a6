"""Tracked repository lists and label child rows."""

from __future__ import annotations

import datetime as _dt
import os

import pyarrow.parquet as pq
import pytest

from helpers import duck, rows
from issuelens.operators import tracked
from issuelens.plans import normalise


def parsed_in_python(lists):
    out = []
    for list_id, text in lists:
        kept = [e.strip() for e in text.split(",") if e.strip()]
        out += [(list_id, i + 1, e, f"/repos/{e}/issues") for i, e in enumerate(kept)]
    return out


def test_tracked_entries_made_up(spark):
    # Made-up configured lists with odd spacing.
    lists = [
        (1, " a/a ,\tb/b\n, ,a/a,"),
        (2, ""),
        (3, " , \t ,\n"),
        (4, " c/c　, D/D , x y/z "),
        (5, "only/one"),
    ]
    df = spark.createDataFrame(
        [(i, t, _dt.datetime(2026, 1, 1)) for i, t in lists], normalise.TRACKED_LISTS_SCHEMA
    )
    got = tracked.tracked_entries(df).collect()
    assert rows(got) == rows(parsed_in_python(lists))
    assert not [r for r in got if r["list_id"] in (2, 3)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tracked_repos_tables(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    lists = [
        (r["list_id"], r["repo_list"])
        for r in pq.read_table(os.path.join(data_dir, "tracked_lists.parquet")).to_pylist()
    ]
    assert rows(normalise.tracked_repos(spark, data_dir).collect()) == rows(parsed_in_python(lists))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_issue_labels(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = normalise.issue_labels(spark, data_dir)
    assert rows(got.collect()) == rows(duck(data_dir, normalise.ISSUE_LABELS_SQL))
    total = duck(data_dir, "select sum(len(labels)) from issue_rows")[0][0]
    assert got.count() == total


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tracked_repos_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert rows(normalise.tracked_repos(spark, data_dir).collect()) == rows(
        duck(data_dir, normalise.TRACKED_REPOS_SQL)
    )


def test_edge_space_matches_python_strip(spark):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    near_misses = ["\u200b", "\u2060", "\ufeff", "x", "-", "_"]
    lists = []
    for i, ch in enumerate(spaces + near_misses):
        # Made-up lists padding entries with one character each.
        lists.append((i, f"{ch}a/{i}{ch},{ch}{ch},b{ch}c/{i}"))
    df = spark.createDataFrame(
        [(i, t, _dt.datetime(2026, 1, 1)) for i, t in lists], normalise.TRACKED_LISTS_SCHEMA
    )
    assert rows(tracked.tracked_entries(df).collect()) == rows(parsed_in_python(lists))
