"""Check job output against hand-computed rows to catch logic errors shared by a job and its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pestle.catalog import JOBS
from tests.support import collect_rows, write_extract
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Yield a future for each selected example. Jobs are mostly idle on small data, so they run concurrently."""

    def run_job(name, extract_dir):
        return JOBS[name](
            spark, write_extract(extract_dir, **EXAMPLES[name][1])
        ).toArrow()

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(results, name):
    header, *expected = map(str.strip, EXAMPLES[name][0].splitlines())
    rows = collect_rows(results[name].result().select(header.split("|")))
    assert sorted(
        "|".join("-" if value is None else str(value) for value in row) for row in rows
    ) == sorted(expected)
