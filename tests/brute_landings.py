"""Plain-Python statements of the landed-response rules, for small inputs.

Each function takes landing rows as dicts and returns the rows a job must
produce, using the standard ``json`` module.  Tests compare the Spark jobs
with these on test-built rows and on the small test tables.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections import defaultdict

REQUIRED = ["id", "number", "title", "state", "created_at", "closed_at", "labels", "comments"]
REPO_REQUIRED = [
    "id",
    "name",
    "full_name",
    "stargazers_count",
    "forks_count",
    "language",
    "open_issues_count",
    "created_at",
]
STAMP = "2027-01-01T00:00:00+00:00"


def micros(ts) -> int | None:
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    delta = ts - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def parse(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def items_of(body):
    v = parse(body)
    return v if isinstance(v, list) else None


def is_pr(item) -> bool:
    return isinstance(item, dict) and "pull_request" in item


def violations(item) -> list[str]:
    if not isinstance(item, dict):
        return list(REQUIRED)
    out = [k for k in REQUIRED if k not in item]
    labels = item.get("labels")
    if "labels" in item and not isinstance(labels, list):
        out.append("labels")
    if isinstance(labels, list) and any(not isinstance(x, dict) or "name" not in x for x in labels):
        out.append("labels.name")
    return out


def login(item):
    user = item.get("user")
    return user.get("login") if isinstance(user, dict) else None


def issue_row(repo, item):
    return (
        item["id"],
        repo,
        item["number"],
        item["title"],
        item["state"],
        login(item),
        item["created_at"],
        item["closed_at"],
        [x["name"] for x in item["labels"]],
        item["comments"],
        STAMP,
    )


def extract(pages):
    out = []
    for p in pages:
        if p["status"] != 200:
            continue
        items = items_of(p["body"])
        if items is None or not all(isinstance(i, dict) for i in items):
            continue
        for pos, it in enumerate(items):
            if is_pr(it) or violations(it):
                continue
            row = issue_row(p["repo"], it)
            out.append(
                (p["run_id"], p["repo"], p["page"], micros(p["fetched_at"]), pos)
                + (row[0],)
                + row[2:10]
            )
    return out


def payload_violations(pages):
    out = set()
    for p in pages:
        if p["status"] != 200:
            continue
        items = items_of(p["body"])
        if items is None:
            continue
        for pos, it in enumerate(items):
            if is_pr(it):
                continue
            for key in violations(it):
                out.add((p["run_id"], p["repo"], p["page"], micros(p["fetched_at"]), pos, key))
    return sorted(out)


def used(pages):
    """(run_id, page) -> [repo, landings, latest fetched_at, body] over status-200 landings."""
    best: dict = {}
    for p in pages:
        if p["status"] != 200:
            continue
        k = (p["run_id"], p["page"])
        if k not in best:
            best[k] = [p["repo"], 0, p["fetched_at"], p["body"]]
        best[k][1] += 1
        if p["fetched_at"] > best[k][2]:
            best[k][2], best[k][3] = p["fetched_at"], p["body"]
    return best


def paged_source(pages):
    out = []
    for (run, page), (repo, n, fetched, body) in used(pages).items():
        items = items_of(body)
        out.append((run, repo, page, n, micros(fetched), None if items is None else len(items)))
    return out


def reads(pages, max_pages=3):
    """run_id -> list of (page, body) a bounded scan reads."""
    u = used(pages)
    runs = {run for run, _ in u}
    out = {}
    for run in runs:
        got = []
        for page in range(1, max_pages + 1):
            if (run, page) not in u:
                break
            body = u[(run, page)][3]
            items = items_of(body)
            if items is not None and len(items) == 0:
                break
            got.append((page, body))
        out[run] = got
    return out


def page_cutoff(pages, max_pages=3):
    repo_of = {p["run_id"]: p["repo"] for p in pages}
    out = []
    for run, got in reads(pages, max_pages).items():
        for page, body in got:
            items = items_of(body)
            out.append((run, repo_of[run], page, None if items is None else len(items)))
    return out


def current_runs(pages):
    first: dict = {}
    for p in pages:
        k = (p["repo"], p["run_id"])
        first[k] = min(first.get(k, p["fetched_at"]), p["fetched_at"])
    best: dict = {}
    for (repo, run), t in first.items():
        if repo not in best or (t, run) > best[repo]:
            best[repo] = (t, run)
    return {repo: run for repo, (_, run) in best.items()}


def issue_ingest(pages, max_pages=3):
    """(issue rows, quarantine rows)."""
    scans = reads(pages, max_pages)
    rows, bad = [], []
    for repo, run in current_runs(pages).items():
        failure = None
        collected = []
        for page, body in scans.get(run, []):
            items = items_of(body)
            if items is None or not all(isinstance(i, dict) for i in items):
                failure = (page, "invalid_body")
                break
            if any(violations(i) for i in items if not is_pr(i)):
                failure = (page, "missing_key")
                break
            collected += [issue_row(repo, i) for i in items if not is_pr(i)]
        if failure:
            bad.append(("issues", repo, run, failure[0], failure[1]))
        else:
            rows += collected
    return rows, bad


def instant(text):
    try:
        return _dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except (AttributeError, ValueError):
        return None


def recent_issues(pages, n=300):
    u = used(pages)
    out = []
    for repo, run in current_runs(pages).items():
        items = []
        for (r, _page), (_repo, _n, _t, body) in u.items():
            if r != run:
                continue
            for it in items_of(body) or []:
                if isinstance(it, dict) and it.get("id") is not None and it.get("created_at") is not None:
                    items.append(it)
        items.sort(key=lambda i: (instant(i["created_at"]), i["id"]), reverse=True)
        out += [(repo, i["id"], i["created_at"]) for i in items[:n] if not is_pr(i)]
    return out


def repo_ingest(bodies):
    by_repo = defaultdict(list)
    for b in bodies:
        by_repo[b["repo"]].append(b)
    rows, bad = [], []
    for repo, landed in by_repo.items():
        ok = [b for b in landed if b["status"] == 200]
        if not ok:
            bad.append(("repos", repo, None, None, "no_success"))
            continue
        obj = parse(max(ok, key=lambda b: b["fetched_at"])["body"])
        if not isinstance(obj, dict):
            bad.append(("repos", repo, None, None, "invalid_body"))
            continue
        if any(k not in obj for k in REPO_REQUIRED):
            bad.append(("repos", repo, None, None, "missing_key"))
            continue
        rows.append(
            (
                obj["id"],
                obj["name"],
                obj["full_name"],
                obj["stargazers_count"],
                obj["forks_count"],
                obj["language"],
                obj["open_issues_count"],
                obj["created_at"],
                STAMP,
            )
        )
    return rows, bad
