"""The tracker API sources, driven by a made-up in-process transport instead of a server."""

from __future__ import annotations

import json
from urllib.parse import parse_qs, urlparse

import pytest
from pyspark import cloudpickle

from helpers import rows
from issuelens.operators import landings
from issuelens.sources import tracker_api


def made_up_issue(i, pr=False):
    # Made-up issue object in the tracker's response shape.
    item = {
        "id": i,
        "number": i,
        "title": f"t{i}",
        "state": "open",
        "user": {"login": "u"},
        "labels": [],
        "comments": 0,
        "created_at": f"2026-11-{(i % 28) + 1:02d}T00:00:00Z",
        "closed_at": None,
    }
    if pr:
        item["pull_request"] = {}
    return item


# Made-up API responses per (repo, page): status and body.
RESPONSES = {
    ("a/a", 1): (200, [made_up_issue(1), made_up_issue(2, pr=True)]),
    ("a/a", 2): (200, [made_up_issue(3)]),
    ("a/a", 3): (200, []),
    ("b/b", 1): (502, {"message": "Bad Gateway"}),
    ("c/c", 1): (200, [made_up_issue(10)]),
    ("c/c", 2): (200, [made_up_issue(11)]),
    ("c/c", 3): (200, [made_up_issue(12)]),
    ("c/c", 4): (200, [made_up_issue(13)]),
}


def made_up_sources():
    """Source classes whose readers answer from RESPONSES; defined here so they travel by value."""
    responses = {k: (status, json.dumps(body)) for k, (status, body) in RESPONSES.items()}

    class Pages(tracker_api.IssuePagesReader):
        def fetch(self, url):
            assert self.request_headers()["Authorization"] == "Bearer made-up-token"
            parsed = urlparse(url)
            repo = parsed.path.removeprefix("/repos/").removesuffix("/issues")
            page = int(parse_qs(parsed.query)["page"][0])
            return responses.get((repo, page), (404, '{"message": "Not Found"}'))

    class Repos(tracker_api.RepoBodiesReader):
        def fetch(self, url):
            repo = urlparse(url).path.removeprefix("/repos/")
            if repo == "b/b":
                return 404, '{"message": "Not Found"}'
            return 200, json.dumps({"id": 1, "name": repo.split("/")[1], "full_name": repo})

    class PagesSource(tracker_api.IssuePagesSource):
        @classmethod
        def name(cls):
            return "made_up_issue_pages"

        def reader(self, schema):
            return Pages(self.options)

    class ReposSource(tracker_api.RepoBodiesSource):
        @classmethod
        def name(cls):
            return "made_up_repo_bodies"

        def reader(self, schema):
            return Repos(self.options)

    return PagesSource, ReposSource


TOKEN = "made-up-token"


@pytest.fixture(scope="module")
def token_file(tmp_path_factory):
    path = tmp_path_factory.mktemp("credentials") / "token"
    path.write_text(f"{TOKEN}\n")
    return str(path)


@pytest.fixture(scope="module")
def sources(spark):
    pages, repos = made_up_sources()
    spark.dataSource.register(pages)
    spark.dataSource.register(repos)
    return pages, repos


def read(spark, fmt, **options):
    reader = spark.read.format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def test_issue_pages_follow_the_page_loop(spark, sources, token_file):
    got = read(
        spark,
        "made_up_issue_pages",
        repos=" a/a, b/b ,\tc/c,",
        base_url="https://tracker.invalid",
        token_file=token_file,
        run_id_base="100",
    )
    assert got.rdd.getNumPartitions() == 3
    keys = sorted((r["run_id"], r["repo"], r["page"], r["status"]) for r in got.collect())
    assert keys == [
        (100, "a/a", 1, 200),
        (100, "a/a", 2, 200),
        (100, "a/a", 3, 200),
        (101, "b/b", 1, 502),
        (102, "c/c", 1, 200),
        (102, "c/c", 2, 200),
        (102, "c/c", 3, 200),
    ]
    issues, bad = landings.issue_snapshot(got)
    assert sorted(r["id"] for r in issues.collect()) == [1, 3, 10, 11, 12]
    assert bad.count() == 0


def test_repo_bodies_land_every_response(spark, sources, token_file):
    got = read(
        spark,
        "made_up_repo_bodies",
        repos="a/a,b/b",
        base_url="https://tracker.invalid",
        token_file=token_file,
    )
    assert rows(got.select("repo", "status").collect()) == rows([("a/a", 200), ("b/b", 404)])
    repos, bad = landings.repo_snapshot(got)
    assert repos.count() == 0
    assert rows(bad.select("repo", "reason").collect()) == rows(
        [("a/a", "missing_key"), ("b/b", "no_success")]
    )


def test_a_place_of_the_token_is_required(monkeypatch):
    options = {"repos": "a/a", "base_url": "https://tracker.invalid"}
    with pytest.raises(ValueError):
        tracker_api.IssuePagesReader(options)
    with pytest.raises(ValueError, match="token_file or token_env"):
        tracker_api.IssuePagesReader({**options, "token": TOKEN})
    reader = tracker_api.IssuePagesReader({**options, "token_env": "MADE_UP_TOKEN"})
    with pytest.raises(ValueError, match="no token in MADE_UP_TOKEN"):
        reader.request_headers()
    monkeypatch.setenv("MADE_UP_TOKEN", TOKEN)
    assert reader.request_headers()["Authorization"] == f"Bearer {TOKEN}"


def test_the_token_is_in_no_row_log_or_plan(spark, sources, token_file, capfd):
    spark.sparkContext.setLogLevel("INFO")
    try:
        got = read(
            spark,
            "made_up_issue_pages",
            repos="a/a,b/b",
            base_url="https://tracker.invalid",
            token_file=token_file,
        )
        rows_ = got.collect()
        got.explain("extended")
    finally:
        spark.sparkContext.setLogLevel("ERROR")
    out, err = capfd.readouterr()
    reader = tracker_api.IssuePagesReader(
        {"repos": "a/a", "base_url": "https://tracker.invalid", "token_file": token_file}
    )
    reader.request_headers()
    settings = str(spark.sparkContext.getConf().getAll())
    assert rows_ and "made_up_issue_pages" in out + err
    for place in (out, err, str(rows_), settings, repr(cloudpickle.dumps(reader))):
        assert TOKEN not in place


def test_a_request_without_an_answer_has_no_status_or_body(monkeypatch):
    monkeypatch.setenv("MADE_UP_TOKEN", TOKEN)

    def refused(request, timeout):
        raise ConnectionRefusedError("refused")

    monkeypatch.setattr(tracker_api.urllib.request, "urlopen", refused)
    options = {"repos": "a/a", "base_url": "https://tracker.invalid", "token_env": "MADE_UP_TOKEN"}
    reader = tracker_api.IssuePagesReader(options)
    (row,) = reader.read(reader.partitions()[0])
    assert (row[1], row[2], row[4], row[5]) == ("a/a", 1, None, None)


def test_landed_responses_flow_into_the_ingest(spark, sources, tmp_path, token_file):
    from issuelens.plans import ingest

    data_dir = str(tmp_path / "landed")
    written = ingest.land_from_api(
        spark,
        data_dir,
        "a/a,b/b,c/c",
        "https://tracker.invalid",
        formats=("made_up_issue_pages", "made_up_repo_bodies"),
        token_file=token_file,
        run_id_base="500",
    )
    assert written == {"issue_pages": 7, "repo_bodies": 3}
    got = ingest.issue_ingest(spark, data_dir)
    assert sorted(r["id"] for r in got.collect()) == [1, 3, 10, 11, 12]
