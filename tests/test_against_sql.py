"""Parity tests comparing each job that has reference SQL against its result in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from stallworks.jobs import all_jobs
from stallworks.plain_sql import list_statement_names
from tests.support import assert_same_rows, run_reference_sql

JOBS = all_jobs()
JOBS_WITH_REFERENCE_SQL = sorted(JOBS.keys() & set(list_statement_names()))

# Session and data directory fixture names for each case.
CASES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "crowded": ("crowded", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}
MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="module", params=CASES)
def case(request):
    """Yield the case's data directory and futures for its selected jobs, keyed by job name.

    The jobs run concurrently in a shared session, which must not affect their results.
    """
    session, data_dir = map(request.getfixturevalue, CASES[request.param])
    test_params = (
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    )
    job_names = [
        params["name"] for params in test_params if params["case"] == request.param
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)

    def run_job(name: str):
        return JOBS[name](session, data_dir).toArrow()

    yield data_dir, {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(case, name):
    data_dir, futures = case
    actual = futures[name].result()
    expected = run_reference_sql(data_dir, name)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
