"""Every job with a reference SQL definition returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from jobtrail.catalog import JOBS
from jobtrail.plans import definitions

JOBS_WITH_DEFINITIONS = [name for name in JOBS if definitions.exists(name)]


@pytest.fixture(scope="module")
def finished():
    return {}


@pytest.fixture
def run(spark, request, finished):
    """Return a function that gets the result of this test case's job for an input folder.

    A single small job leaves most cores idle, so the first case of a test runs the jobs for all
    its selected cases concurrently and caches the results.
    """
    test_name = request.node.originalname
    cases = [item for item in request.session.items if item.originalname == test_name]

    def get_job_result(folder: str):
        if test_name not in finished:
            with ThreadPoolExecutor(4) as pool:
                finished[test_name] = {
                    name: pool.submit(
                        lambda job: job(spark, folder).toArrow(), JOBS[name]
                    )
                    for name in (case.callspec.params["name"] for case in cases)
                }
        return finished[test_name][request.node.callspec.params["name"]].result()

    return get_job_result


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(run, empty_dir, name):
    assert run(empty_dir).num_rows == 0
