"""Check that every job with reference SQL matches that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pestle.catalog import JOBS, get_expected_sql
from tests.support import assert_matches, query_duckdb

POPULATED_EXTRACTS = ["sample_dir", "unruly_dir"]
EXTRACTS = [*POPULATED_EXTRACTS, "on_bounds_dir", "empty_dir"]


@pytest.fixture(scope="module")
def results(spark, request):
    """Map each selected test case to a future. Jobs mostly wait on small inputs, so they run concurrently."""

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["extract"], case["name"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["extract"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_expected_sql(job)]
)
@pytest.mark.parametrize("extract", EXTRACTS)
def test_job_matches_reference_sql(request, results, extract, name):
    expected = query_duckdb(
        request.getfixturevalue(extract), get_expected_sql(JOBS[name])
    )
    assert (
        expected.num_rows > 0 or extract not in POPULATED_EXTRACTS
    ), "an empty result would prove nothing"
    assert_matches(results[extract, name].result(), expected)
