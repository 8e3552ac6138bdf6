"""Check that each job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetwatt.jobs import JOBS
from fleetwatt.plans.crosscheck import PACKAGE_ROOT, load_crosscheck_sql
from tests.rough_data import write_dirty_extracts
from tests.support import assert_matches_sql, get_sample_data_dir

SQL_JOB_NAMES = {path.stem for path in PACKAGE_ROOT.rglob("*.sql")}
CHECKED_JOBS = {
    job.__name__: job
    for domain_jobs in JOBS.values()
    for job in domain_jobs
    if job.__name__ in SQL_JOB_NAMES
}


@pytest.fixture(scope="module", params=["as delivered", "damaged"])
def folder(request, tmp_path_factory):
    if request.param == "as delivered":
        return get_sample_data_dir("sf0.001")
    return write_dirty_extracts(
        get_sample_data_dir("sf0.01"), tmp_path_factory.mktemp("rough")
    )


@pytest.fixture(scope="module")
def results(spark, folder):
    """Run the jobs concurrently, since a single job leaves most cores idle on such a small dataset."""
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(job, spark, folder) for name, job in CHECKED_JOBS.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CHECKED_JOBS)
def test_job_matches_reference_sql(name, folder, results):
    assert_matches_sql(results[name].result(), load_crosscheck_sql(name), folder)
