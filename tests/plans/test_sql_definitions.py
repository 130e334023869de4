"""Test that every job with a SQL definition returns the same result as its query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lotwise.catalog import JOBS
from lotwise.plans.cleaning import cleaned_table
from lotwise.sql_definitions import list_sql_jobs
from tests.support.compare import assert_same_table


@pytest.fixture(scope="module")
def results(request, awkward, empty):
    """Yield futures for this module's selected tests. Jobs run concurrently as one small job leaves most cores idle."""
    datasets = {"awkward": awkward, "empty": empty}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    for dataset in datasets.values():
        dataset.run(cleaned_table)

    def run_job(data, name):
        return datasets[data].run(JOBS[name]).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["data"], case["name"]): pool.submit(run_job, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_jobs())
@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_job_matches_sql_definition(request, results, data, name):
    expected = request.getfixturevalue(data).defined(name)
    assert data == "empty" or expected.num_rows > 0
    assert_same_table(results[data, name].result(), expected)
