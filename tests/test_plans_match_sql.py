"""Tests that every plan with an equivalent SQL statement returns the same rows in Spark and DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from racetrace.operators.skew import HOT_GROUP_ROWS_SETTING, SMALL_INPUT_BYTES_SETTING
from racetrace.plans import discover_plans, sql
from racetrace.session import temporary_settings
from tests.support import assert_same_rows, run_sql

PLANS = discover_plans()
STATEMENTS = sql.load_statements()

# Force the plans Spark would choose for large tables: disable automatic broadcasts and treat larger sessions as hot.
LARGE_INPUT_CONF = {
    HOT_GROUP_ROWS_SETTING: 20,
    SMALL_INPUT_BYTES_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

CASES = {
    "small": ("small_dir", {}),
    "odd": ("odd_dir", {}),
    "odd-as-if-large": ("odd_dir", LARGE_INPUT_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield result futures for the selected cases. They are tiny, so they run concurrently in separate SparkSessions."""

    def run_plan(name, data_dir, conf):
        session = spark.newSession()
        with temporary_settings(session, conf):
            return PLANS[name](session, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_plan_matches_sql
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for params in selected_params:
        fixture_name, conf = CASES[params["case"]]
        futures[params["name"], params["case"]] = pool.submit(
            run_plan, params["name"], request.getfixturevalue(fixture_name), conf
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql(request, results, name, case):
    data_dir = request.getfixturevalue(CASES[case][0])
    assert_same_rows(results[name, case].result(), run_sql(data_dir, STATEMENTS[name]))


def test_every_statement_returns_rows_on_edge_case_data(odd_dir):
    assert [
        name
        for name, statement in STATEMENTS.items()
        if run_sql(odd_dir, statement).num_rows == 0
    ] == []
