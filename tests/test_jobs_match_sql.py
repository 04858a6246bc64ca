"""Tests that each job with a reference SQL query returns the same rows as that query."""

import pytest

from nightmart.jobs.index import all_jobs
from nightmart.jobs.sql import get_reference_sql

JOBS_WITH_SQL = [name for name in all_jobs() if get_reference_sql(name)]


@pytest.mark.slow
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize(
    ("extract", "large_plans"),
    [("small_extract", False), ("odd_extract", True), ("empty_extract", False)],
    ids=["plain", "odd_at_scale", "empty"],
)
def test_job_matches_reference_sql(request, mismatches, name, extract, large_plans):
    if mismatch := mismatches[name, request.getfixturevalue(extract), large_plans]:
        pytest.fail(mismatch, pytrace=False)
