"""Staging and summary against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from issuelens.plans import summary

CASES = [
    (summary.stg_issues, summary.STG_ISSUES_SQL),
    (summary.repo_issue_stats, summary.REPO_ISSUE_STATS_SQL),
    (summary.author_ranking, summary.AUTHOR_RANKING_SQL),
    (summary.repo_issue_summary, summary.REPO_ISSUE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql))
