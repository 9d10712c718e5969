"""Test that every deterministic query matches its DuckDB reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from creaseline.plain_sql import load_statements
from creaseline.registry import QUERIES
from creaseline.session import create_sibling_session
from tests.support import NO_BROADCASTS, assert_same_table, run_sql

SQL_STATEMENTS = load_statements()

# Read the dirty exports with broadcasts disabled, to simulate cluster-scale tables, and in a time zone far from UTC.
SPARK_CONF_BY_FIXTURE = {
    "sample_exports": {},
    "dirty_exports": {**NO_BROADCASTS, "spark.sql.session.timeZone": "Pacific/Apia"},
    "empty_exports": {},
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' queries concurrently, since a single small query leaves most cores idle."""

    def run_query(name, fixture_name, folder):
        return QUERIES[name](
            create_sibling_session(spark, SPARK_CONF_BY_FIXTURE[fixture_name]), folder
        ).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["exports"]) for params in selected_params]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            case: pool.submit(run_query, *case, request.getfixturevalue(case[1]))
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("exports", SPARK_CONF_BY_FIXTURE)
@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL_STATEMENTS])
def test_result_equals_sql(request, results, name, exports):
    assert_same_table(
        results[name, exports].result(),
        run_sql(SQL_STATEMENTS[name], request.getfixturevalue(exports)),
    )


@pytest.mark.parametrize("exports", ["empty_exports"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
)
def test_estimates_and_models_accept_empty_tables(results, name, exports):
    result = results[name, exports].result()
    if name == "approx_distinct_profile":
        assert set(result["approx_distinct"].to_pylist()) == {0}
    else:
        assert result.num_rows == 0
