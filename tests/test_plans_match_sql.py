"""Test that every plan with a SQL definition returns the same result as that SQL in DuckDB."""

import pytest

from jobscope.plans.catalog import PLANS, get_sql_definition
from tests.support import (
    MULTI_PARTITION_SETTINGS,
    assert_same_table,
    connect_duckdb,
    run_plans,
    get_sample_folder,
    settings,
)

PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_sql_definition(plan)]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, awkward_folder) -> str:
    return (
        awkward_folder if request.param == "awkward" else get_sample_folder("sf0.001")
    )


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run only the plans whose tests were selected and return their results."""
    selected = {
        item.callspec.params.get("plan_name")
        for item in request.session.items
        if hasattr(item, "callspec")
    }
    with settings(spark, MULTI_PARTITION_SETTINGS):
        return run_plans(
            spark,
            {name: PLANS[name] for name in PLANS_WITH_SQL if name in selected},
            folder,
        )


@pytest.mark.parametrize("plan_name", PLANS_WITH_SQL)
def test_plan_matches_sql_definition(results, folder, plan_name):
    assert_same_table(
        results[plan_name].result(),
        connect_duckdb(folder),
        get_sql_definition(PLANS[plan_name]),
    )


def test_every_sql_definition_returns_rows_for_edge_case_data(awkward_folder):
    connection = connect_duckdb(awkward_folder)
    assert [
        name
        for name in PLANS_WITH_SQL
        if not connection.sql(get_sql_definition(PLANS[name])).fetchall()
    ] == []
