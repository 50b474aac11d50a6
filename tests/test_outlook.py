"""Forecast, title search, missing numbers and response fields: reference statements, laws and edge cases."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck
from issuelens.operators import forecast, gaps, payload_schema, search
from issuelens.plans import outlook as jobs
from issuelens.plans.current import CURRENT_ISSUES_SQL

FOLDERS = ["odd", "sf0.01"]
PAGES = "run_id long, repo string, page int, fetched_at timestamp, status int, body string"
NOON = dt.datetime(2026, 12, 1, 12)


@pytest.mark.parametrize("folder", FOLDERS)
def test_missing_numbers_match_their_statement(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(jobs.backfill_plan(spark, data_dir), duck(data_dir, jobs.BACKFILL_PLAN_SQL))


def test_missing_numbers_across_blocks_and_odd_items(spark):
    far = 3 * gaps.BLOCK
    bodies = [
        ("a/a", 200, [{"number": 3}, {"number": 4, "pull_request": None}, {"number": "5"}, {"number": None}, {}]),
        ("a/a", 200, [7, None, {"number": 6}, {"number": 0}, {"number": -2}, {"number": far}]),
        ("a/a", 200, [{"number": 3}]),
        ("a/a", 502, [{"number": 1}]),
        ("A/a", 200, [{"number": 1}, {"number": 2}]),
        ("b/b", 200, {"number": 9}),
        (None, 200, [{"number": 9}]),
    ]
    rows = [(1, repo, 1, NOON, status, json.dumps(body)) for repo, status, body in bodies]
    pages = spark.createDataFrame([*rows, (1, "a/a", 1, NOON, 200, None), (1, "a/a", 1, NOON, 200, '[{"number":1}')], PAGES)
    got = gaps.missing_numbers(pages).orderBy("first_number").collect()
    assert [tuple(r) for r in got] == [("a/a", 1, 2, 2), ("a/a", 5, 5, 1), ("a/a", 7, far - 1, far - 7)]
    assert gaps.missing_numbers(pages.where("false")).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_matches_its_statement(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = jobs.issue_search(spark, data_dir)
    want = duck(data_dir, jobs.ISSUE_SEARCH_SQL)
    assert want
    assert_same(got, want)


def test_search_ignores_case_and_orders_ties(spark):
    titles = ["Crash on start", "crash ON start", None, "", "Größe der Größe", "unrelated"]
    rows = [(i, "b/b" if i else "c/c", t) for i, t in enumerate(titles)]
    issues = spark.createDataFrame(rows, "id long, repo string, title string")
    found = lambda *queries, k=10: [
        (r.query, r.position, r.issue_id) for r in search.search_titles(issues, queries, k).orderBy("query", "position").collect()
    ]
    assert found("start, crash!", "GRÖSSE größe", "?", "start, crash!") == [
        ("GRÖSSE größe", 1, 4), ("start, crash!", 1, 1), ("start, crash!", 2, 0)
    ]
    assert found("START, CRASH!", k=1) == [("START, CRASH!", 1, 1)]
    assert found("grosse") == found() == []
    assert search.search_titles(issues.where("false"), ["crash"]).count() == 0


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.1"])
def test_forecasts_are_no_worse_than_the_mean_of_the_year(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    created = duck(data_dir, f"""
        select repo, cast(cast(created_at as timestamptz) as date) from ({CURRENT_ISSUES_SQL}) where created_at is not null""")
    weeks = collections.Counter((repo, day + dt.timedelta(days=6 - day.weekday())) for repo, day in created)
    last = jobs.LAST_KNOWN_WEEK
    coming = [last + dt.timedelta(weeks=w) for w in range(1, 14)]
    past = [last - dt.timedelta(weeks=w) for w in range(52)]
    repos = {repo for repo, week in weeks if week <= last}
    got = {(r.repo, r.week_ending): r.forecast for r in jobs.issue_forecast(spark, data_dir).collect()}
    assert set(got) == {(repo, week) for repo in repos for week in coming}
    assert all(0 <= f < float("inf") for f in got.values())
    mean = {repo: sum(weeks[repo, week] for week in past) / 52 for repo in repos}
    error = sum((f - weeks[key]) ** 2 for key, f in got.items())
    assert error <= 1.02 * sum((mean[repo] - weeks[repo, week]) ** 2 for repo, week in got)


def test_forecast_follows_a_rise_and_not_the_future(spark):
    last = dt.date(2026, 8, 30)
    noon = lambda weeks_ago: dt.datetime(2026, 8, 30, 12) - dt.timedelta(weeks=weeks_ago)
    rows = [("rising", noon(w)) for w in range(26) for _ in range(10)]
    rows += [("quiet", noon(80)), ("new", noon(-1)), ("rising", None), (None, noon(1))]
    issues = spark.createDataFrame(rows, "repo string, created_at timestamp")
    got = forecast.issue_forecast(issues, last, weeks=2).collect()
    assert {(r.repo, r.week_ending) for r in got} == {
        (repo, last + dt.timedelta(weeks=w)) for repo in ("rising", "quiet") for w in (1, 2)
    }
    assert all(r.forecast == 0 if r.repo == "quiet" else 9 < r.forecast <= 10 for r in got)
    later = issues.unionByName(spark.createDataFrame([("rising", noon(-1))] * 50, issues.schema))
    assert sorted(forecast.issue_forecast(later, last, weeks=2).collect()) == sorted(got)
    assert forecast.issue_forecast(issues.where("false"), last).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_level_fields_match_a_count_by_key(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = jobs.payload_schema(spark, data_dir).cache()
    want = duck(data_dir, """
        with bodies as (
          select distinct repo, fetched_at, case when json_valid(body) then cast(body as json) end as body
          from repo_bodies where status = 200),
        fields as (
          select fetched_at, body, unnest(json_keys(body)) as path from bodies where json_type(body) = 'OBJECT')
        select path, count(*), min(fetched_at), max(fetched_at) from fields group by path""")
    top = got.where("source = 'repos' and not contains(path, '.') and not contains(path, '[]')")
    # A value has one type, so the types of a top-level key add up to its records.
    assert_same(top.groupBy("path").agg(F.sum("records"), F.min("first_seen"), F.max("last_seen")), want)
    paths = {(r.source, r.path, r.type) for r in got.collect()}
    assert {("issues", "user.login", "string"), ("issues", "labels[].name", "string"), ("issues", "labels", "array")} <= paths
    assert len(paths) == got.count()


def test_fields_of_nested_records_with_copies_and_odd_bodies(spark):
    later = NOON + dt.timedelta(hours=1)
    first = '[{"a": 1, "A": 1.0, "b": {"c": [[true], "x"]}, "b.c": null}, {"a": 1e2, "d": []}, 5]'
    rows = [
        (1, "r/r", 1, NOON, 200, first), (1, "r/r", 1, NOON, 200, first), (1, "r/r", 2, later, 200, '[ {"a":' + "9" * 5000 + "}]"),
        (2, "r/r", 1, later, 502, '[{"no": 1}]'), (3, "r/r", 1, later, 200, '{"no": 1}'), (4, "r/r", 1, later, 200, '[{"no": NaN}]'),
        (5, "r/r", 1, later, 200, None), (6, "r/r", 1, later, 200, '[{"no": 1}'), (7, "r/r", 1, later, 200, "[" * 200_000),
        (None, "r/r", None, later, 200, '[{"\\ud800": ""}]'),
    ]
    pages = spark.createDataFrame(rows, PAGES)
    profile = payload_schema.payload_schema(pages, "issues", ["run_id", "page", "fetched_at"], listed=True)
    assert {(r.path, r.type): (r.records, r.first_seen, r.last_seen) for r in profile.collect()} == {
        ("a", "integer"): (2, NOON, later), ("a", "decimal"): (1, NOON, NOON), ("A", "decimal"): (1, NOON, NOON),
        ("b", "object"): (1, NOON, NOON), ("b.c", "array"): (1, NOON, NOON), ("b.c", "null"): (1, NOON, NOON),
        ("b.c[]", "array"): (1, NOON, NOON), ("b.c[]", "string"): (1, NOON, NOON), ("b.c[][]", "boolean"): (1, NOON, NOON),
        ("d", "array"): (1, NOON, NOON), ("?", "string"): (1, later, later),
    }
    assert payload_schema.payload_schema(pages.where("false"), "issues", ["run_id", "fetched_at"], listed=True).count() == 0
