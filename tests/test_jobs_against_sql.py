"""Compare each job that has a reference SQL query with that query's result in DuckDB."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from driftloom.catalog import get_all_jobs, read_expected_sql
from driftloom.session import TASK_ROWS_SETTING
from tests.helpers import assert_matches_sql, get_physical_plan

JOBS = {name: job for name, job in get_all_jobs().items() if read_expected_sql(job)}
# The edge-case dataset also exercises the large-data strategies and a time zone with DST.
SETTINGS = {
    "sample_data": {},
    "awkward_data": {
        TASK_ROWS_SETTING: "16",
        "spark.sql.session.timeZone": "America/Havana",
    },
}


def check(spark, data_dir, job):
    result = job(spark, data_dir)
    assert_matches_sql(result, data_dir, read_expected_sql(job))
    plan = get_physical_plan(result)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    sessions = {dataset: spark.newSession() for dataset in SETTINGS}
    for dataset, settings in SETTINGS.items():
        for key, value in settings.items():
            sessions[dataset].conf.set(key, value)
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
        and (
            "TEST_DATA_DIR" in os.environ
            or item.callspec.params["data"] != "sample_data"
        )
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(
            check, sessions[dataset], request.getfixturevalue(dataset), JOBS[name]
        )
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SETTINGS)
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(request, outcomes, name, data):
    request.getfixturevalue(data)
    outcomes[name, data].result()
