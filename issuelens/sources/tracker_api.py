"""Tracker REST API as Spark data sources: landed issue pages and repository bodies.

Each configured repository is one input partition, so requests run in
parallel across executors and a slow repository holds up only its own task.
The sources land responses as they come, one row per request, with the
columns of ``issue_pages`` and ``repo_bodies``; the ingest jobs in
:mod:`issuelens.operators.landings` turn them into raw tables.  Nothing is
parsed or retried here: a failed request is landed with its status and body,
and the ingest decides what to do with it.

Options (all text, as Spark passes them):

* ``repos`` - comma-separated ``owner/name`` list, parsed like a tracked list;
* ``base_url`` - API root, e.g. ``https://api.example.com``;
* ``token_file`` or ``token_env`` - a file, or an environment variable of the executors, with
  the bearer token; one is required, since anonymous calls are rate-limited;
* ``max_pages`` (3), ``per_page`` (100), ``timeout`` seconds (30);
* ``headers`` - extra request headers as a JSON object;
* ``run_id_base`` - first run id; each repository's run is this plus its
  position in the list (default: from the start time).

Only the place of the token is an option.  Each task reads the token there when it
starts its requests, so the token is in no query plan, row, log or setting of Spark.
"""

from __future__ import annotations

import datetime as _dt
import http.client
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass
from typing import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

ISSUE_PAGES_SCHEMA = (
    "run_id bigint, repo string, page int, fetched_at timestamp, status int, body string"
)
REPO_BODIES_SCHEMA = "repo string, fetched_at timestamp, status int, body string"


def parse_repo_list(text: str) -> list[str]:
    """Comma-separated entries, stripped of white space, blanks dropped, order and repeats kept."""
    return [e.strip() for e in (text or "").split(",") if e.strip()]


@dataclass
class RepoPartition(InputPartition):
    position: int
    repo: str


class _Reader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.repos = parse_repo_list(options.get("repos", ""))
        self.base_url = options.get("base_url", "").rstrip("/")
        self.token_file = options.get("token_file")
        self.token_env = options.get("token_env")
        if not self.base_url:
            raise ValueError("option base_url is required")
        if "token" in options:
            raise ValueError("name a token_file or token_env; an option would show the token in query plans")
        if not (self.token_file or self.token_env):
            raise ValueError("option token_file or token_env is required")
        self.timeout = float(options.get("timeout", "30"))
        self.headers = json.loads(options.get("headers", "{}"))

    def partitions(self) -> list[RepoPartition]:
        return [RepoPartition(i, repo) for i, repo in enumerate(self.repos)]

    def token(self) -> str:
        """The token, read anew so that the pickled reader never holds it."""
        if self.token_file:
            with open(self.token_file, encoding="utf-8") as held:
                token = held.read().strip()
        else:
            token = os.environ.get(self.token_env, "").strip()
        if not token:
            raise ValueError(f"no token in {self.token_file or self.token_env}")
        return token

    def request_headers(self) -> dict[str, str]:
        return {
            "Accept": "application/json",
            **self.headers,
            "Authorization": f"Bearer {self.token()}",
        }

    def fetch(self, url: str) -> tuple[int | None, str | None]:
        """One GET: the status and the body text, whatever the status.

        A request without an answer, as after a time-out or a refused connection, has
        neither.
        """
        req = urllib.request.Request(url, headers=self.request_headers())
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException):
            return None, None


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


class IssuePagesReader(_Reader):
    """Newest-first issue pages of each repository, up to ``max_pages``.

    The scan stops after a page that is not status 200 or is an empty JSON
    array; a short page does not stop it.
    """

    def __init__(self, options: dict[str, str]):
        super().__init__(options)
        self.max_pages = int(options.get("max_pages", "3"))
        self.per_page = int(options.get("per_page", "100"))
        self.run_id_base = int(options.get("run_id_base", str(int(time.time() * 1000) * 1_000_000)))

    def page_url(self, repo: str, page: int) -> str:
        query = urllib.parse.urlencode(
            {
                "state": "all",
                "sort": "created",
                "direction": "desc",
                "per_page": self.per_page,
                "page": page,
            }
        )
        return f"{self.base_url}/repos/{repo}/issues?{query}"

    def read(self, partition: RepoPartition) -> Iterator[tuple]:
        run_id = self.run_id_base + partition.position
        for page in range(1, self.max_pages + 1):
            status, body = self.fetch(self.page_url(partition.repo, page))
            yield (run_id, partition.repo, page, _now(), status, body)
            if status != 200:
                break
            try:
                items = json.loads(body)
            except ValueError:
                continue
            if isinstance(items, list) and not items:
                break


class RepoBodiesReader(_Reader):
    """One repository object per configured repository."""

    def read(self, partition: RepoPartition) -> Iterator[tuple]:
        status, body = self.fetch(f"{self.base_url}/repos/{partition.repo}")
        yield (partition.repo, _now(), status, body)


class IssuePagesSource(DataSource):
    """``spark.read.format("tracker_issue_pages")``: landed issue-list responses."""

    @classmethod
    def name(cls) -> str:
        return "tracker_issue_pages"

    def schema(self) -> str:
        return ISSUE_PAGES_SCHEMA

    def reader(self, schema) -> IssuePagesReader:
        return IssuePagesReader(self.options)


class RepoBodiesSource(DataSource):
    """``spark.read.format("tracker_repo_bodies")``: landed repository responses."""

    @classmethod
    def name(cls) -> str:
        return "tracker_repo_bodies"

    def schema(self) -> str:
        return REPO_BODIES_SCHEMA

    def reader(self, schema) -> RepoBodiesReader:
        return RepoBodiesReader(self.options)


def register(spark) -> None:
    """Make both formats available to ``spark.read.format``."""
    spark.dataSource.register(IssuePagesSource)
    spark.dataSource.register(RepoBodiesSource)
