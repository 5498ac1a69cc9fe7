"""Tests that every job with a SQL definition exactly matches the result of running that SQL in DuckDB."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_sample_extract_path, write_extract
from wardledger.catalog import JOBS
from wardledger.definitions import SqlDefinitions
from wardledger.operators.ordering import ROWS_PER_SLICE_SETTING
from wardledger.session import session_setting

SQL_DEFINITIONS = SqlDefinitions()
JOBS_WITH_SQL = [name for name in JOBS if name in SQL_DEFINITIONS]
READ_ONLY_JOBS = [
    name
    for name in JOBS_WITH_SQL
    if "location" not in inspect.signature(JOBS[name]).parameters
]


def submit_job_comparisons(spark, data_dir, request) -> dict[str, Future]:
    """Run the job-to-SQL comparison for each selected test that uses the calling fixture.

    Jobs on small data leave most cores idle, so the comparisons run concurrently.
    """

    def assert_job_matches_sql(name):
        assert_matches_sql(
            JOBS[name](spark, data_dir), SQL_DEFINITIONS.statement(name), data_dir
        )

    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(assert_job_matches_sql, name) for name in job_names}


@pytest.fixture(scope="module")
def compared_on_sample(spark, request):
    return submit_job_comparisons(spark, get_sample_extract_path("sf0.001"), request)


@pytest.fixture(scope="module")
def compared_on_rough_data(spark, rough_extract, request):
    with session_setting(spark, ROWS_PER_SLICE_SETTING, "10"):
        return submit_job_comparisons(spark, rough_extract, request)


@pytest.fixture(scope="module")
def compared_on_nothing(spark, tmp_path_factory, request):
    return submit_job_comparisons(
        spark, write_extract(tmp_path_factory.mktemp("empty")), request
    )


@pytest.mark.parametrize("name", [*READ_ONLY_JOBS, "build_warehouse"])
def test_matches_sql_on_sample_extract(compared_on_sample, name):
    compared_on_sample[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_dirty_data_with_hot_keys_split(compared_on_rough_data, name):
    compared_on_rough_data[name].result()


# read_claims_folder is excluded because it raises by design when there are no valid claim files.
@pytest.mark.parametrize(
    "name", [name for name in READ_ONLY_JOBS if name != "read_claims_folder"]
)
def test_matches_sql_on_empty_tables(compared_on_nothing, name):
    compared_on_nothing[name].result()
