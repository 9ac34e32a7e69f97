"""Test the data volume that graph algorithms broadcast and materialize per step, using synthetic data."""

import pytest
from pyspark.sql import DataFrame

from jobscope.operators import graph
from tests.support import make_df, get_physical_plan, rows


@pytest.fixture
def saved(monkeypatch) -> list[tuple[DataFrame, DataFrame]]:
    """Record the input and materialized DataFrames of each call to `graph.save_step`."""
    steps, original_save = [], graph.save_step
    monkeypatch.setattr(
        graph,
        "save_step",
        lambda df: steps.append((df, original_save(df))) or steps[-1][1],
    )
    return steps


def test_no_step_broadcasts_a_table_that_grows_with_the_graph(spark, saved):
    edges = make_df(spark, "src long, dst long", [(1, 2), (2, 1), (2, -3)])
    assert rows(
        graph.relabel_components(graph.strongly_connected_components(edges))
    ) == [(1, 1, 2), (2, 1, 2)]
    weighted_edges = make_df(spark, "src long, dst long, length int", [(0, 1, 1)])
    assert rows(graph.longest_paths(spark.range(2).toDF("node"), weighted_edges)) == [
        (0, 0),
        (1, 1),
    ]
    assert (
        graph.distances_from_nearest_origin(
            spark.range(2000).selectExpr("id AS node", "0 AS origin"), edges
        ).count()
        == 2001
    )
    broadcast_steps = [
        step for step, _ in saved if "BroadcastExchange" in get_physical_plan(step)
    ]
    assert broadcast_steps == [
        saved[-1][0]
    ], "only the last frontier, of one node, is small enough"


def test_converged_subgraphs_are_excluded_from_later_steps(spark, saved):
    chain = [(node, node + 1) for node in range(8)]
    pairs = [(node, -node) for node in range(100, 600)]
    edges = make_df(spark, "src int, dst int", chain + pairs)
    distances = graph.distances_from_each_origin(edges.toDF("origin", "node"), edges)
    chain_distances = [
        (origin, node, node - origin - 1) for node in range(9) for origin in range(node)
    ]
    assert rows(distances, "origin", "node", "hops") == sorted(
        chain_distances + [(*pair, 0) for pair in pairs]
    )
    assert sum(materialized_df.count() for _, materialized_df in saved) < 3 * len(pairs)
