"""Compare each job that has a SQL definition with the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from parkpulse.definitions import has_definition
from parkpulse.jobs import JOBS
from tests.support import assert_matches_definition, planning_for_large_data, settings

parametrize_exact_jobs = pytest.mark.parametrize(
    "name", [name for name in JOBS if has_definition(name)]
)

ALL_PAIRS_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")
CONCURRENT_JOBS = 4


def compare_jobs(request, spark, data_dir):
    """Check the selected tests' jobs and map each to a completed future (row count or exception).

    Jobs run concurrently because query planning dominates their runtime on small data.
    """

    def compare_job(name):
        result_df = JOBS[name](spark, data_dir)
        row_count = assert_matches_definition(result_df, name, data_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not any(operator in plan for operator in ALL_PAIRS_OPERATORS)
        return row_count

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        return {name: pool.submit(compare_job, name) for name in job_names}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return compare_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_messy(request, spark, messy_dir):
    non_utc_conf = {"spark.sql.session.timeZone": "Pacific/Auckland"}
    with planning_for_large_data(spark), settings(spark, non_utc_conf):
        return compare_jobs(request, spark, messy_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return compare_jobs(request, spark, empty_dir)


@parametrize_exact_jobs
def test_sample_warehouse(on_sample, name):
    assert on_sample[name].result() > 0


@parametrize_exact_jobs
def test_messy_warehouse_with_large_data_plans_in_non_utc_time_zone(on_messy, name):
    assert on_messy[name].result() > 0


@parametrize_exact_jobs
def test_empty_fact_tables(on_empty, name):
    on_empty[name].result()
