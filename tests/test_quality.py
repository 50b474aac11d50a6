"""Checks, the model build and load bookkeeping against DuckDB statements."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from issuelens.plans import loads, quality, summary

CASES = [
    (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (quality.check_accepted_values, quality.CHECK_ACCEPTED_VALUES_SQL),
    (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    (quality.check_issue_unique, quality.CHECK_ISSUE_UNIQUE_SQL),
    (quality.quality_report, quality.QUALITY_REPORT_SQL),
    (quality.model_build, summary.REPO_ISSUE_SUMMARY_SQL),
    (loads.load_report, loads.LOAD_REPORT_SQL),
    (loads.repo_link_check, loads.REPO_LINK_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql))


def test_checks_fail_on_dirty_rows(spark, odd):
    """The odd folder carries bad states and repeated keys, so those two checks must fail."""
    report = {r["check_name"]: r for r in quality.quality_report(spark, odd).collect()}
    assert len(report) == 8
    assert not report["accepted_values_stg_issues_state"]["passed"]
    assert not report["assert_issue_unique_per_repo"]["passed"]
    assert report["not_null_stg_issues_issue_id"]["passed"]
