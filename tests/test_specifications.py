"""Run each job that has a SQL specification in Spark and compare its output with that SQL run in DuckDB.

Query planning dominates the runtime on small tables, so the selected jobs run concurrently, each in
its own SparkSession.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from casemill.catalog import discover_jobs
from casemill.plans.specifications import has_specification, build_specification_sql
from casemill.session import configured
from tests.duck import run_duckdb_query
from tests.support import LARGE_DATA_CONF, assert_same_rows, collect_rows

JOBS = {name: job for name, job in discover_jobs().items() if has_specification(name)}

# Spark configuration overrides, keyed by the name of the fixture that provides the input tables.
CONF_BY_FIXTURE = {
    "small_data": {},
    "awkward_data": {
        **LARGE_DATA_CONF,
        "spark.sql.session.timeZone": "America/New_York",
    },
}


@pytest.fixture(scope="module")
def results(request, spark):
    def run_job(job_name, fixture_name, data_dir):
        session = spark.newSession()
        with configured(session, CONF_BY_FIXTURE[fixture_name]):
            result_df = JOBS[job_name](session, data_dir)
            return result_df.columns, collect_rows(result_df)

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_job, *case, request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", CONF_BY_FIXTURE)
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_specification(request, results, name, tables):
    columns, rows = results[name, tables].result()
    expected = run_duckdb_query(
        request.getfixturevalue(tables), build_specification_sql(name)
    )
    assert columns == expected.columns
    assert_same_rows(rows, expected.rows)
    assert rows or tables == "small_data"
