"""Erased authors are gone from every stored copy, and nothing else changes.  All logins are made up for the test."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck
from issuelens.operators import landings
from issuelens.operators.erasure import erased_body, erased_landings
from issuelens.plans import erasure, ingest
from issuelens.session import store_root
from issuelens.sources import snapshots


def files(root: str) -> dict[str, float]:
    paths = (os.path.join(folder, f) for folder, _, names in os.walk(root) for f in names)
    return {p: os.path.getmtime(p) for p in paths}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_no_stored_copy_names_the_erased(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = duck(data_dir, erasure.AUTHOR_ERASURE_SQL)
    assert_same(erasure.author_erasure(spark, data_dir), want)
    root = f"{store_root(spark, data_dir)}/erased"
    for table in (erasure.ROWS, erasure.LANDINGS, erasure.SUMMARY):
        assert len(os.listdir(f"{root}/{table}")) == 1
    bodies = [r.body for r in snapshots.read_published(spark, root, erasure.LANDINGS).select("body").collect()]
    for body in bodies:
        try:
            items = json.loads(body)
        except ValueError:
            assert not any(login in body for login in erasure.LOGINS)
            continue
        for item in items if isinstance(items, list) else []:
            user = item.get("user") if isinstance(item, dict) else None
            assert not user or user.get("login") not in erasure.LOGINS
    authors = snapshots.read_published(spark, root, erasure.SUMMARY).agg(F.concat_ws(" ", F.collect_list("top_authors")))
    assert not set(erasure.LOGINS) & set(authors.first()[0].replace(",", " ").replace("(", " ").split())

    before = files(root)
    assert_same(erasure.author_erasure(spark, data_dir), want)
    assert files(root) == before


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ingest_of_erased_landings_loses_only_the_names(spark, data_root, folder):
    pages = ingest.issue_pages(spark, f"{data_root}/{folder}")
    issues, bad = landings.issue_snapshot(pages)
    author = F.col("author_login")
    busiest = issues.where(author.isNotNull()).groupBy(author).count().orderBy(F.desc("count"), author).limit(3)
    logins = [r.author_login for r in busiest.collect()]
    assert len(logins) == 3
    erased_issues, erased_bad = landings.issue_snapshot(erased_landings(pages, logins))
    want = issues.withColumn("author_login", F.when(~author.isin(*logins), author))
    assert_same(erased_issues, want.collect())
    assert_same(erased_bad, bad.collect())


def test_bodies_of_every_kind(spark):
    named = {"id": 1, "user": {"login": "ann", "type": "User"}, "n": 1.5, "z": None, "labels": [{"name": "é"}], "body": "by ann"}
    other = {"id": 2, "user": {"login": "Ann"}, "body": "ann said"}
    escaped = json.dumps([named]).replace('"ann"', '"\\u0061nn"')
    cases = [
        (json.dumps([named, 7, None, other, {"user": None}, {}]), [named | {"user": None}, 7, None, other, {"user": None}, {}]),
        (escaped, [named | {"user": None}]),
    ]
    kept = [json.dumps([other]), json.dumps({"message": "ann"}), "[]", "", None, '[{"id": 1', ' [ {"id":1} ] ', '"ann"']
    emptied = ['[{"user": {"login": "ann"', '[{"user": {"login": "ann"}}] more', '[{"user": {"login": "ann"}}], []']
    bodies = [c[0] for c in cases] + kept + emptied
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    got = [r.body for r in rows.select("i", erased_body(F.col("body"), ["ann", "bob"]).alias("body")).orderBy("i").collect()]
    assert [json.loads(b) for b in got[:2]] == [c[1] for c in cases]
    assert got[2:] == kept + [""] * len(emptied)
