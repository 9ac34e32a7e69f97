"""Test the distributed graph algorithms against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from jobscope.analytics import data_flow, task_graphs
from jobscope.operators import graph
from jobscope.sources import Sources
from tests.estate import task
from tests.support import ago, make_df, rows, table

CHAIN_EDGES = [(node, node + 1) for node in range(120)]


def random_edges(seed: int, num_nodes: int, num_edges: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return sorted(
        {tuple(rng.sample(range(1000, 1000 + num_nodes), 2)) for _ in range(num_edges)}
    )


def bfs_distances(edges, start) -> dict:
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency[node]:
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def get_nodes(edges) -> list:
    return sorted({node for edge in edges for node in edge})


@pytest.fixture
def steps(monkeypatch) -> list:
    """Return a list that gains one entry for each call to `graph.save_step`."""
    save_calls, original_save = [], graph.save_step
    monkeypatch.setattr(
        graph, "save_step", lambda df: save_calls.append(1) or original_save(df)
    )
    return save_calls


def test_distances_from_each_origin_match_bfs_in_few_steps(spark, steps):
    edges = CHAIN_EDGES + random_edges(1, 40, 55)
    origins = [0, 100, 1000, 1001, 5000]
    seeds = make_df(spark, "node int, origin int", zip(origins, origins))
    result = graph.distances_from_each_origin(
        seeds, make_df(spark, "src int, dst int", edges)
    )
    expected = [
        (node, origin, hops)
        for origin in origins
        for node, hops in bfs_distances(edges, origin).items()
    ]
    assert rows(result, "node", "origin", "hops") == sorted(expected)
    assert len(steps) < len(CHAIN_EDGES) / 4


def test_distances_through_hub_node_avoid_path_explosion(spark, monkeypatch):
    edges = (
        [(node, 0) for node in range(1, 60)]
        + [(0, node) for node in range(100, 160)]
        + [(159, 200)]
    )
    row_counts, original_save = [], graph.save_step
    monkeypatch.setattr(
        graph,
        "save_step",
        lambda df: row_counts.append(df.count()) or original_save(df),
    )
    seeds = make_df(spark, "node int, origin string", [(1, "b"), (2, "a"), (159, "z")])
    result = graph.distances_from_nearest_origin(
        seeds, make_df(spark, "src int, dst int", edges)
    )
    nearest = {node: rest for node, *rest in rows(result)}
    assert (nearest[100], nearest[159], nearest[200]) == ([2, "a"], [0, "z"], [1, "z"])
    assert max(row_counts) <= len(edges)


def test_connected_components(spark, steps):
    edges = CHAIN_EDGES + random_edges(2, 80, 45)
    result = graph.relabel_components(
        graph.connected_components(make_df(spark, "src int, dst int", edges))
    )
    undirected = edges + [(dst, src) for src, dst in edges]
    reachable = {node: bfs_distances(undirected, node) for node in get_nodes(edges)}
    assert rows(result) == [
        (node, min(members), len(members)) for node, members in reachable.items()
    ]
    assert len(steps) < len(CHAIN_EDGES) / 4


def test_strongly_connected_components(spark, steps):
    chained_cycles = [
        edge
        for n in range(500, 515, 3)
        for edge in ((n, n + 1), (n + 1, n), (n + 1, n + 2), (n + 2, n + 3))
    ]
    edges = [*CHAIN_EDGES, (110, 5), *chained_cycles, *random_edges(3, 40, 60)]
    result = graph.relabel_components(
        graph.strongly_connected_components(make_df(spark, "src int, dst int", edges))
    )
    reachable = {node: bfs_distances(edges, node) for node in get_nodes(edges)}
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    assert rows(result) == [
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    ]
    assert len(steps) < len(CHAIN_EDGES) / 2


def test_long_bidirectional_chain_converges_to_one_component_in_few_steps(spark, steps):
    edges = [
        edge for node in range(300) for edge in ((node, node + 1), (node + 1, node))
    ]
    members = rows(
        graph.strongly_connected_components(make_df(spark, "src int, dst int", edges))
    )
    assert (len(members), len({component for _, component in members})) == (301, 1)
    assert len(steps) < 30


def test_root_causes_traverse_long_chain_with_shortcut_in_few_steps(spark, monkeypatch):
    def make_lineage_event(job: int, source: int) -> dict:
        tables = {
            "source_table_full_name": f"t{source}",
            "target_table_full_name": f"t{job}",
        }
        return {
            "entity_type": "JOB",
            "entity_metadata": {"job_info": {"job_id": str(job)}},
            **tables,
        }

    save_calls = []
    original_save = data_flow.save_step
    monkeypatch.setattr(
        data_flow, "save_step", lambda df: save_calls.append(1) or original_save(df)
    )
    failures = [
        {
            "job_id": str(job),
            "result_state": "FAILED",
            "period_start_time": ago(minutes=99 - job),
        }
        for job in range(40)
    ]
    lineage = table(
        spark,
        "table_lineage",
        [
            *[make_lineage_event(job, job - 1) for job in range(40)],
            make_lineage_event(39, 3),
        ],
    )
    result = data_flow.find_failure_root_causes(
        table(spark, "job_run_timeline", failures), lineage, ago(hours=0)
    )
    assert rows(result, "job_id", "root_job_id", "hops") == sorted(
        (str(job), "0", 4 if job == 39 else job) for job in range(40)
    )
    assert len(save_calls) < 12


def test_table_pagerank_matches_reference_on_reversed_lineage(spark, awkward_folder):
    lineage = Sources.in_folder(spark, awkward_folder).lineage
    pairs = set(rows(lineage, "source_table_full_name", "target_table_full_name"))
    tables = {name for pair in pairs for name in pair if name}
    edges = [(src, dst) for src, dst in pairs if src and dst and src != dst]
    scores = dict.fromkeys(tables, 1 / len(tables))
    for _ in range(10):
        contributions = Counter()
        for name in tables:
            recipients = [src for src, dst in edges if dst == name] or tables
            contributions.update(
                dict.fromkeys(recipients, scores[name] / len(recipients))
            )
        scores = {
            name: 0.15 / len(tables) + 0.85 * contributions[name] for name in tables
        }

    result = rows(data_flow.compute_table_pagerank(lineage))
    assert {name: score for name, score, _ in result} == pytest.approx(
        scores, rel=1e-12
    )
    assert {name: count for name, _, count in result if count} == Counter(
        src for src, _ in edges
    )


def test_task_levels_and_upstream_closure_match_reference(spark, monkeypatch):
    rng = random.Random(0)
    graphs = {
        "ladder": {
            str(n): [str(n - offset) for offset in (1, 2, n) if 0 < offset <= n]
            for n in range(40)
        }
    }
    for job in range(30):
        graphs[str(job)] = {
            key: rng.sample("abcdefg", rng.choice([0, 0, 1, 1, 2])) for key in "abcdefg"
        }
    closure, levels = [], []
    for job_id, dependencies in graphs.items():
        for key in dependencies:
            frontiers = [set(dependencies[key])]
            while frontiers[-1] and len(frontiers) <= len(dependencies):
                frontiers.append(
                    {
                        upstream
                        for node in frontiers[-1]
                        for upstream in dependencies[node]
                    }
                )
            min_hops = {
                node: hops
                for hops, frontier in reversed(list(enumerate(frontiers, 1)))
                for node in frontier
            }
            closure += [(job_id, key, *pair) for pair in min_hops.items()]
            levels.append(
                (
                    job_id,
                    key,
                    bool(frontiers[-1]),
                    None if frontiers[-1] else len(frontiers) - 1,
                )
            )
    tasks = table(
        spark,
        "job_tasks",
        [task(job_id, *pair) for job_id in graphs for pair in graphs[job_id].items()],
    )
    assert rows(task_graphs.compute_upstream_closure(tasks)) == sorted(closure)
    assert rows(task_graphs.compute_task_levels(tasks)) == sorted(levels)
    monkeypatch.setattr(graph, "_BLOCK_LINKS", 10)
    assert rows(task_graphs.compute_task_levels(tasks)) == sorted(levels)


def test_closure_of_few_long_chains_is_spread_across_partitions(spark):
    chains = [
        task(job_id, str(n), [str(n - 1)]) for job_id in "abcd" for n in range(800)
    ]
    closure = task_graphs.compute_upstream_closure(table(spark, "job_tasks", chains))
    assert (
        closure.count()
        == closure.filter("int(task_key) - int(upstream_key) = hops").count()
        == 4 * 800 * 799 / 2
    )
    rows_per_file = [
        pq.read_metadata(urlparse(path).path).num_rows for path in closure.inputFiles()
    ]
    assert max(rows_per_file) < sum(rows_per_file) / 6
