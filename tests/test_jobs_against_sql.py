"""Check that each job with a reference SQL query returns the same columns, types and rows as that query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tillroll.cli import available_jobs
from tillroll.jobs.sql import list_sql_jobs

JOBS = available_jobs()
MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit the selected cases to a thread pool up front, since one job on tiny tables leaves most cores idle."""

    def compare(job: str, data_dir: str) -> None:
        assert_matches_sql(JOBS[job](spark, data_dir), job, data_dir)

    futures: dict[tuple[str, str], Future] = {}
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    for item in request.session.items:
        if item.module is request.module:
            job, delivery = (
                item.callspec.params["job"],
                item.callspec.params["delivery"],
            )
            futures[job, delivery] = pool.submit(
                compare, job, request.getfixturevalue(f"{delivery}_dir")
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("delivery", ["small", "awkward", "empty"])
@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_reference_sql(comparisons, job, delivery):
    comparisons[job, delivery].result()
