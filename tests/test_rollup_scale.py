"""Test the intermediate row count of the user access rollup, using synthetic data."""

from jobscope.analytics import table_use
from tests.estate import event
from tests.support import rows, table


def count_operator_output_rows(operator_name: str, node) -> int:
    """Sum `numOutputRows` across all operators with the given name in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_operator_output_rows(operator_name, node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_operator_output_rows(operator_name, node.plan())
    node_rows = (
        node.metrics().apply("numOutputRows").value()
        if node.nodeName() == operator_name
        else 0
    )
    return node_rows + sum(
        count_operator_output_rows(operator_name, node.children().apply(i))
        for i in range(node.children().size())
    )


def test_rollup_preaggregates_tables_and_days_before_expanding_grains(spark):
    days_ago = [*range(200), *range(19_750, 19_760)]
    events = [
        event(None, f"c.s.t{day}", "c.r.out" if day % 2 else None, 24 * day)
        for day in days_ago
    ]
    result = table_use.build_user_access_rollup(
        table(spark, "table_lineage", 2 * events)
    )
    assert rows(result) == [
        ("Unknown", "catalog", "c", None, 210, 1, 210),
        ("Unknown", "schema", "c", "r", 0, 1, 105),
        ("Unknown", "schema", "c", "s", 210, 0, 210),
        ("Unknown", "user", None, None, 210, 1, 210),
    ]
    assert (
        0
        < count_operator_output_rows(
            "Expand", result._jdf.queryExecution().executedPlan()
        )
        < 50
    )
