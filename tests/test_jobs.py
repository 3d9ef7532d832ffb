"""Tests that run every job with its defaults against reference SQL, a brute-force version or a quality threshold."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfrank.jobs import discover_jobs
from shelfrank.sources.scratch import scratch_scope
from tests import quality
from tests.expected import ExpectedResults
from tests.helpers import assert_same_rows, collect_rows

JOBS = discover_jobs()
BRUTE_FORCE_CHECKED_JOBS = [name for name in JOBS if hasattr(ExpectedResults, name)]
QUALITY_CHECKED_JOBS = [name for name in JOBS if hasattr(quality, name)]


@pytest.fixture(scope="module")
def result_of(request, session, odd_site, sample_site):
    """Run the selected tests' jobs concurrently, since small jobs leave most cores idle."""

    def run_job(name):
        dataset = sample_site if name in QUALITY_CHECKED_JOBS else odd_site
        with scratch_scope(session):
            return JOBS[name](session, dataset.data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if "result_of" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    futures = {name: pool.submit(run_job, name) for name in job_names}
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", BRUTE_FORCE_CHECKED_JOBS)
def test_job_matches_brute_force(result_of, odd_site, name):
    expected = getattr(odd_site, name)()
    assert expected
    assert_same_rows(result_of(name), expected)


@pytest.mark.parametrize("name", QUALITY_CHECKED_JOBS)
def test_job_meets_quality_threshold(result_of, sample_site, name):
    getattr(quality, name)(collect_rows(result_of(name)), sample_site)
