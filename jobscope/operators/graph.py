"""Graph algorithms implemented as iterative joins.

Edges are distinct (src, dst) rows, and a node can be any orderable type. Traversals run to convergence, so there
is no depth limit; shortcuts such as path doubling keep a long chain from costing one iteration per edge.
Iterations are checkpointed to shared storage, and high-degree nodes are handled by partial aggregation and
skew joins. Searches use shuffle joins, since broadcasts would pass through the driver on every iteration.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain, count, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    arrays_zip,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jobscope.operators.joins import block_join, lookup_join
from jobscope.operators.partitioning import (
    get_shuffle_partitions,
    with_columns_computed_once,
)
from jobscope.operators.ranking import max_row_per_key, min_row_per_key
from jobscope.storage import save_step

# Maximum size of a path table, as a multiple of the edge scans it replaces.
_MAX_PATH_GROWTH_FACTOR = 4

# Cap the stride, or the number of paths along a long chain would grow quadratically with its length.
_MAX_STRIDE = 128

# Use a block join when an iteration outputs more rows than this, since its inputs may fit in a single task.
_MAX_SINGLE_HOP_ROWS = 200_000

# Broadcast frontiers of at most this many rows to avoid shuffling the path table.
_MAX_BROADCAST_ROWS = 1000

# Approximate number of nodes and edges per block, and a sentinel level that no real path reaches.
_BLOCK_LINKS, _UNSETTLED = 2000, 1 << 30

# Labels usually converge within this many single-hop iterations; path doubling only pays off after that.
_SINGLE_HOP_STEPS = 7


def shuffle_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Run `lookup_join` as a sort-merge join, for tables that grow with the graph and are joined every iteration."""
    return lookup_join(rows, lookup.hint("merge"), keys, how)


def distances_from_each_origin(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, origin, hops): the distance from each origin in the (node, origin) `seeds` to reachable nodes."""
    return _breadth_first_search(seeds, edges, keys=["node", "origin"], least=["hops"])


def distances_from_nearest_origin(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Like `distances_from_each_origin`, but keep only each node's nearest origin; the smallest origin breaks ties."""
    return _breadth_first_search(seeds, edges, keys=["node"], least=["hops", "origin"])


def _breadth_first_search(
    seeds: DataFrame, edges: DataFrame, keys: list[str], least: list[str]
) -> DataFrame:
    """Run a multi-source BFS. Each iteration checkpoints only newly visited rows; the deepest form the next frontier."""
    visited = frontier = save_step(
        min_row_per_key(seeds.withColumn("hops", lit(0)), keys, *least)
    )
    depth, frontier_size = 0, frontier.count()
    for paths, stride in _iter_doubling_paths(edges, onward_only=True):
        sources = frontier.withColumnRenamed("node", "src")
        if (
            "origin" in keys
            and _count_join_rows(sources, paths, "src") > _MAX_SINGLE_HOP_ROWS
        ):
            expanded = block_join(sources, paths, "src")
        elif frontier_size > _MAX_BROADCAST_ROWS:
            expanded = shuffle_join(sources, paths, ["src"], "inner")
        else:
            expanded = lookup_join(paths, broadcast(sources), ["src"], "inner")
        candidates = expanded.select(
            col("dst").alias("node"),
            "origin",
            (col("hops") + col("length")).alias("hops"),
        )
        newly_visited = save_step(
            min_row_per_key(candidates, keys, *least).join(
                visited.hint("merge"), keys, "anti"
            )
        )
        visited = visited.unionByName(newly_visited)
        depth = depth + stride
        frontier = newly_visited.filter(col("hops") == depth)
        if not (frontier_size := frontier.count()):
            break
    return visited


def _iter_doubling_paths(
    edges: DataFrame, onward_only: bool = False
) -> Iterator[tuple[DataFrame, int]]:
    """Yield (paths, stride) indefinitely, where `paths` holds all (src, dst, length) shortest paths up to `stride`.

    The stride doubles as long as the path count, computed before building the paths, stays within budget.
    A search continues only from the endpoints of full-stride paths. With `onward_only`, the next table keeps just
    the paths starting at those endpoints, which prunes the fully explored parts of the graph.
    """
    paths = save_step(edges.select("src", "dst", lit(1).alias("length")))
    stride = 1
    yield paths, stride
    edge_count = paths.count()
    while stride < _MAX_STRIDE:
        if onward_only:
            endpoints = paths.filter(col("length") == stride).select(
                col("dst").alias("src")
            )
            paths = save_step(
                shuffle_join(paths, endpoints.distinct(), ["src"], "semi")
            )
        prefixes = paths.filter(col("length") == stride).select(
            "src", col("dst").alias("via")
        )
        suffixes = paths.select(
            col("src").alias("via"), "dst", (col("length") + stride).alias("length")
        )
        if (
            _count_join_rows(prefixes, suffixes, "via")
            > _MAX_PATH_GROWTH_FACTOR * stride * edge_count
        ):
            break
        extended = shuffle_join(prefixes, suffixes, ["via"], "inner").drop("via")
        shortest = (
            paths.unionByName(extended)
            .groupBy("src", "dst")
            .agg(F.min("length").alias("length"))
        )
        paths, stride = save_step(shortest), 2 * stride
        yield paths, stride
    yield from repeat((paths, stride))


def _count_join_rows(left: DataFrame, right: DataFrame, key: str) -> float:
    tagged_keys = left.select(key, lit(1.0).alias("in_left")).union(
        right.select(key, lit(0.0))
    )
    pair_counts = tagged_keys.groupBy(key).agg(
        (F.sum("in_left") * F.sum(1 - col("in_left"))).alias("pairs")
    )
    return pair_counts.agg(F.sum("pairs")).first()[0] or 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node with an edge, ignoring direction; `component` is a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour
    with the smallest hash, which shrinks the graph by a constant factor per iteration regardless of its shape.
    """
    edges, merge_history = save_step(edges), []
    while not merge_history or not edges.isEmpty():
        min_endpoint = F.least(
            _random_sort_key("src", len(merge_history)),
            _random_sort_key("dst", len(merge_history)),
        )
        candidates = edges.select(
            explode(array("src", "dst")).alias("node"), min_endpoint.alias("preferred")
        )
        merges = save_step(
            candidates.groupBy("node").agg(
                F.min("preferred")["node"].alias("component")
            )
        )
        merge_history.append(merges)
        undirected = F.least("src", "dst").alias("src"), greatest("src", "dst").alias(
            "dst"
        )
        edges = save_step(contract_edges(edges, merges).select(*undirected).distinct())
    # Compose the merges in reverse, starting from the smallest, so that each is processed only once.
    return reduce(
        lambda later, earlier: _remap_merged_nodes(earlier, "component", later),
        reversed(merge_history),
    )


def contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the edges between different components, given (node, component) `merges`. May contain duplicates."""
    return _remap_merged_nodes(
        _remap_merged_nodes(edges, "src", merges), "dst", merges
    ).filter(col("src") != col("dst"))


def _remap_merged_nodes(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in `column` with the node it was merged into, if any."""
    joined = shuffle_join(rows, merges.toDF(column, "_merged_into"), [column])
    return joined.withColumn(column, coalesce("_merged_into", column)).drop(
        "_merged_into"
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node that shares a cycle with another. `edges` must have no self-loops.

    Each node is labelled with its minimum ancestor and minimum descendant under a random node ordering. Nodes on
    the same cycle share both labels, so edges whose endpoints' labels differ are dropped. When both labels are the
    same node, that node's component is complete. The remaining graph is processed in the next iteration.
    """
    edges = save_step(edges)
    components = edges.limit(0).toDF("node", "component")
    is_complete = col("ancestor") == col("descendant")
    for seed in count():
        edges = _trim_source_and_sink_edges(edges)
        if edges.isEmpty():
            break
        labels = _min_ancestor_and_descendant(edges, seed)
        labelled_edges = shuffle_join(
            edges, labels.withColumnRenamed("node", "src"), ["src"], "inner"
        )
        dst_labels = labels.withColumnRenamed("node", "dst")
        same_label_edges = save_step(
            shuffle_join(labelled_edges, dst_labels, dst_labels.columns, "semi")
        )
        components = components.union(
            same_label_edges.filter(is_complete).select("src", "ancestor")
        )
        edges = same_label_edges.filter(~is_complete).select("src", "dst")
    return components.distinct()


def _trim_source_and_sink_edges(edges: DataFrame) -> DataFrame:
    """Drop edges that leave a source or enter a sink, repeating while each pass at least halves the edge count."""
    previous_count = math.inf
    edge_count = edges.count()
    while 0 < edge_count <= previous_count / 2:
        targets = edges.select("dst").toDF("src").distinct()
        sources = edges.select("src").toDF("dst").distinct()
        edges = save_step(
            shuffle_join(
                shuffle_join(edges, targets, ["src"], "semi"), sources, ["dst"], "semi"
            )
        )
        previous_count = edge_count
        edge_count = edges.count()
    return edges


def _min_ancestor_and_descendant(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, ancestor, descendant): the minimum of each, including the node itself, in `seed`'s random order."""
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    labels = nodes.withColumn("forward", explode(lit([True, False]))).withColumn(
        "label", _random_sort_key("node", seed)
    )
    for current_paths in chain(
        repeat(edges, _SINGLE_HOP_STEPS),
        (paths for paths, _ in _iter_doubling_paths(edges)),
    ):
        # Pointer jumping: each node receives labels from its current label's node as well as from its neighbours.
        links = (
            labels.select("forward", col("label.node").alias("sender"), "node")
            .union(current_paths.select(lit(True), "src", "dst"))
            .union(current_paths.select(lit(False), "dst", "src"))
        )
        sender_labels = labels.select("forward", col("node").alias("sender"), "label")
        messages = shuffle_join(
            links, sender_labels, ["forward", "sender"], "inner"
        ).drop("sender")
        candidates = messages.unionByName(
            labels.withColumn("before", col("label")), allowMissingColumns=True
        )
        labels = save_step(
            candidates.groupBy("forward", "node").agg(
                F.min("label").alias("label"), F.min("before").alias("before")
            )
        )
        if labels.filter(col("label") != col("before")).isEmpty():
            break
    return labels.groupBy("node").agg(
        F.min(when(col("forward"), col("label.node"))).alias("ancestor"),
        F.min(when(~col("forward"), col("label.node"))).alias("descendant"),
    )


def relabel_components(members: DataFrame) -> DataFrame:
    """Return (node, component, size), with each component in `members` relabelled to its smallest node."""
    members = save_step(members)
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("name"), F.count("*").alias("size")
    )
    joined = shuffle_join(members, component_stats, ["component"], "inner")
    return joined.select("node", col("name").alias("component"), "size")


def topological_levels(
    nodes: DataFrame, edges: DataFrame, family: Column | None = None
) -> DataFrame:
    """Return (node, level): the length of the longest path ending at each node, or null on or downstream of a cycle.

    The graph is first hash-partitioned into blocks of bounded size, and each block resolves the nodes whose
    ancestors all lie within it. Iterative joins resolve the rest. `family` is an expression over `node` that groups
    related nodes.
    """
    block_levels = save_step(
        _levels_within_blocks(nodes, edges, lit(0) if family is None else family)
    )
    is_resolved = col("level") < _UNSETTLED
    unresolved = block_levels.filter(~is_resolved)
    if unresolved.isEmpty():
        return block_levels
    edges = save_step(
        lookup_join(edges, unresolved.toDF("dst", "level"), ["dst"], "semi")
    )
    cycle_nodes = (
        strongly_connected_components(edges)
        .select("node")
        .union(block_levels.filter("level IS NULL").select("node"))
    )
    blocked_nodes = distances_from_nearest_origin(
        cycle_nodes.withColumn("origin", lit(0)), edges
    ).select("node")

    # Weight each edge from a resolved node by the length of the whole path through it.
    acyclic_edges = lookup_join(edges, blocked_nodes.toDF("dst"), ["dst"], "anti")
    acyclic_edges = lookup_join(
        acyclic_edges, block_levels.toDF("src", "level"), ["src"]
    )
    length = when(is_resolved, col("level") + 1).otherwise(1)
    paths = longest_paths(
        block_levels.join(blocked_nodes, "node", "anti"),
        acyclic_edges.withColumn("length", length),
    )
    level = when(is_resolved, col("level")).otherwise(col("length"))
    return block_levels.join(paths, "node", "left").select("node", level.alias("level"))


def _levels_within_blocks(
    nodes: DataFrame, edges: DataFrame, family: Column
) -> DataFrame:
    """Return (node, level), computed independently within each block.

    The level is at least `_UNSETTLED` downstream of a cross-block edge, and null on or downstream of a cycle
    within the block.
    """
    links = nodes.select("node", lit(None).alias("src")).union(
        edges.select("dst", "src")
    )
    block_counts = links.groupBy(family.alias("family")).agg(
        ceil(F.count("*") / _BLOCK_LINKS).alias("blocks")
    )
    block, source_block = (
        pmod(xxhash64(endpoint), "blocks") for endpoint in ("node", "src")
    )
    # Collapse all of a node's incoming cross-block edges into a single null source.
    local_sources = collect_list(when(block == source_block, col("src")))
    has_cross_block_edge = bool_or("is_outer")
    blocks = (
        lookup_join(
            links.withColumn("family", family), block_counts, ["family"], "inner"
        )
        .withColumn("is_outer", isnotnull("src") & (block != source_block))
        .groupBy("family", block.alias("block"), "node")
        .agg(
            when(has_cross_block_edge, concat(local_sources, array(lit(None))))
            .otherwise(local_sources)
            .alias("sources")
        )
        .repartition(get_shuffle_partitions(links), "family", "block")
        .groupBy("family", "block")
        .agg(collect_list(struct("node", "sources")).alias("members"))
    )

    def to_indices(sources: Column) -> Column:
        return transform(
            sources, lambda source: array_position("nodes", source).cast("int") - 1
        )

    def update_levels(state: Column, _: Column) -> Column:
        def accumulate_max_level(acc: Column, source_index: Column) -> Column:
            level = (
                when(source_index.isNull(), _UNSETTLED).otherwise(
                    state[0][source_index]
                )
                + 1
            )
            return when(acc >= level, acc).when(acc < level, level)

        def resolve_level(current_level: Column, source_indices: Column) -> Column:
            return coalesce(
                current_level, aggregate(source_indices, lit(0), accumulate_max_level)
            )

        # `state` is [current levels, previous levels]. A level stays null until all its predecessors' levels are known.
        return when(state[0] == state[1], state).otherwise(
            array(zip_with(state[0], "places", resolve_level), state[0])
        )

    initial_levels = array_repeat(lit(None).cast("int"), size("nodes"))
    levels = aggregate(
        "nodes", array(initial_levels, array()), update_levels, lambda state: state[0]
    )
    return (
        with_columns_computed_once(
            with_columns_computed_once(blocks, nodes=col("members.node")),
            places=transform("members.sources", to_indices),
        )
        .select(inline(arrays_zip("nodes", levels)))
        .toDF("node", "level")
    )


def longest_paths(nodes: DataFrame, acyclic_edges: DataFrame) -> DataFrame:
    """Return (node, length): the longest path to each node, over edges with a non-negative `length`.

    Each iteration relaxes a node's incoming edges and also prepends the longest path to its current path's start.
    """
    edges = save_step(acyclic_edges.select("dst", "length", "src"))
    paths = save_step(nodes.select("node", lit(0), "node").toDF("dst", "length", "src"))
    previous_total, total = None, 0
    while total != previous_total:
        extended = shuffle_join(
            edges.union(paths), paths.toDF("src", "lead", "start"), ["src"], "inner"
        )
        candidates = extended.selectExpr(
            "dst", "length + lead AS length", "start AS src"
        )
        paths = save_step(max_row_per_key(candidates, ["dst"], "length", "src"))
        previous_total = total
        total = paths.agg(F.sum("length")).first()[0]
    return paths.select(col("dst").alias("node"), "length")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return (node, score) after `iterations` synchronous updates. Dangling nodes contribute evenly to all nodes."""
    out_degrees = edges.groupBy(col("src").alias("node")).agg(
        F.count("*").alias("degree")
    )
    nodes = save_step(nodes.select("node").join(out_degrees, "node", "left"))
    node_count = max(nodes.count(), 1)
    scores = nodes.withColumn("score", lit(1 / node_count))
    for _ in range(iterations):
        dangling_mass = (
            scores.filter("degree IS NULL").agg(F.sum("score")).first()[0] or 0.0
        )
        base_score = (1 - damping + damping * dangling_mass) / node_count
        contributions = scores.select(
            col("node").alias("src"), (col("score") / col("degree")).alias("gift")
        )
        incoming = lookup_join(edges, contributions, ["src"], "inner").select(
            col("dst").alias("node"), "gift"
        )
        scores = save_step(
            incoming.unionByName(
                nodes.withColumn("gift", lit(0.0)), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(
                F.max("degree").alias("degree"),
                (base_score + damping * F.sum("gift")).alias("score"),
            )
        )
    return scores.select("node", "score")


def _random_sort_key(node_col: str, seed: int) -> Column:
    """Return a sort key that orders nodes pseudo-randomly and is deterministic for a given `seed`."""
    return struct(
        xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("node")
    )
