"""Check that every job with an exact result matches its reference SQL on sample, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from panelworks.plans.index import JOBS
from tests.compare import assert_tables_equal, run_sql, get_reference_sql


@pytest.fixture(scope="module")
def folders(data_root, messy_dir, empty_dir):
    return {"sample": f"{data_root}/sf0.01", "messy": messy_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected jobs concurrently, since a single job on small tables leaves most cores idle."""

    def run_job(name, data):
        return JOBS[name](spark, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["data"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_job_matches_reference_sql(results, folders, name, data):
    assert_tables_equal(
        results[name, data].result(), run_sql(get_reference_sql(name), folders[data])
    )
