"""Transitive table lineage and failure propagation analysis."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from jobscope.analytics import views
from jobscope.analytics.lookups import DEFAULT_LOOKBACK_HOURS
from jobscope.analytics.table_use import get_distinct_table_accesses
from jobscope.operators import graph
from jobscope.operators.joins import lookup_join
from jobscope.operators.ordered import with_running_aggregates
from jobscope.storage import save_step


def build_table_edges(lineage: DataFrame) -> DataFrame:
    """Return the distinct (src, dst) table edges from all lineage events, excluding self-loops."""
    edges = lineage.select(
        col(views.SOURCE_TABLE_COLUMN).alias("src"),
        col(views.TARGET_TABLE_COLUMN).alias("dst"),
    )
    return edges.filter("src != '' AND dst != '' AND src != dst").distinct()


def _get_table_nodes(lineage: DataFrame) -> DataFrame:
    return (
        views.explode_table_accesses(lineage)
        .select(col("table_name").alias("node"))
        .distinct()
    )


def find_root_sources(lineage: DataFrame) -> DataFrame:
    """Pair each table with the root tables it derives from. A root table has no upstream tables."""
    edges = save_step(build_table_edges(lineage))
    roots = (
        edges.select("src")
        .distinct()
        .join(edges.select("dst").toDF("src").distinct(), "src", "anti")
    )
    distances = graph.distances_from_each_origin(
        roots.select("src", "src").toDF("node", "origin"), edges
    )
    return (
        distances.filter("hops > 0")
        .select("node", "origin", "hops")
        .toDF("table_name", "root_table", "hops")
    )


def find_connected_components(lineage: DataFrame) -> DataFrame:
    """Group tables into connected components, which can be migrated or governed independently."""
    components = graph.connected_components(build_table_edges(lineage))
    members = (
        _get_table_nodes(lineage)
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    return graph.relabel_components(members).toDF(
        "table_name", "component", "component_size"
    )


def find_cycles(lineage: DataFrame) -> DataFrame:
    """Find circular dependencies: strongly connected components of two or more tables."""
    members = graph.strongly_connected_components(build_table_edges(lineage))
    return graph.relabel_components(members).toDF(
        "table_name", "cycle_group", "group_size"
    )


def compute_table_pagerank(
    lineage: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score table importance with PageRank on the reversed lineage graph, so scores propagate to source tables."""
    edges = save_step(build_table_edges(lineage))
    scores = graph.page_rank(
        _get_table_nodes(lineage),
        edges.select("dst", "src").toDF("src", "dst"),
        iterations,
        damping,
    )
    dependent_counts = edges.groupBy(col("src").alias("node")).agg(
        count("*").alias("direct_dependents")
    )
    ranked = scores.join(dependent_counts, "node", "left").fillna(
        0, ["direct_dependents"]
    )
    return ranked.withColumnRenamed("node", "table_name")


def find_tables_downstream_of_failures(
    timeline: DataFrame,
    lineage: DataFrame,
    now: datetime,
    hours: int = DEFAULT_LOOKBACK_HOURS,
) -> DataFrame:
    """Return tables that may be stale due to a failure in the last `hours`, with the nearest failed job."""
    writes = views.get_write_events(views.get_job_events(lineage))
    failed_job_writes = lookup_join(
        writes, _get_first_failures(timeline, now, hours), ["job_id"], "semi"
    )
    seeds = failed_job_writes.select(
        col("table_name").alias("node"), col("job_id").alias("origin")
    )
    distances = graph.distances_from_nearest_origin(seeds, build_table_edges(lineage))
    return distances.select("node", "hops", "origin").toDF(
        "table_name", "hops", "failed_job_id"
    )


def find_failure_root_causes(
    timeline: DataFrame,
    lineage: DataFrame,
    now: datetime,
    hours: int = DEFAULT_LOOKBACK_HOURS,
) -> DataFrame:
    """Return each job that failed in the last `hours`, with the upstream job that failed first.

    A root cause propagates from a job to the readers of its tables that failed later. To avoid joining
    writers to readers, each table's failed jobs are sorted by failure time, and a reader takes the earliest
    cause among the preceding writers. This repeats until no job finds an earlier cause.
    """
    initial_cause = struct(
        "first_failure_at", col("job_id").alias("root_job_id"), lit(0).alias("hops")
    )
    job_causes = save_step(
        _get_first_failures(timeline, now, hours).withColumn("cause", initial_cause)
    )
    accesses = save_step(
        lookup_join(
            get_distinct_table_accesses(lineage), job_causes, ["job_id"], "semi"
        )
    )
    while True:
        candidates = _propagate_causes_via_tables(job_causes, accesses).union(
            _propagate_causes_via_roots(job_causes)
        )
        updates = (
            candidates.filter("offer < cause")
            .groupBy("job_id")
            .agg(F.min("offer").alias("offer"))
        )
        causes_with_updates = save_step(job_causes.join(updates, "job_id", "left"))
        if causes_with_updates.filter("offer IS NOT NULL").isEmpty():
            return job_causes.select(
                "job_id", "first_failure_at", "cause.root_job_id", "cause.hops"
            )
        job_causes = causes_with_updates.withColumn(
            "cause", coalesce("offer", "cause")
        ).drop("offer")


def _propagate_causes_via_tables(
    job_causes: DataFrame, accesses: DataFrame
) -> DataFrame:
    """Return (job_id, cause, offer) per table read; `offer` is the earliest cause among writers that failed earlier."""
    is_write = col("access") == views.WRITE
    candidates = with_running_aggregates(
        lookup_join(accesses, job_causes, ["job_id"], "inner"),
        ["table_name"],
        ["first_failure_at", is_write],
        least={"offer": when(is_write, _add_hops("cause", 1))},
    )
    return candidates.filter(~is_write).select("job_id", "cause", "offer")


def _propagate_causes_via_roots(job_causes: DataFrame) -> DataFrame:
    """Return the cause of each job's current root. Pointer jumping doubles the propagation distance per iteration."""
    roots = job_causes.select("job_id", "cause").toDF("root_job_id", "root_cause")
    joined = lookup_join(
        job_causes.select("job_id", "cause", "cause.root_job_id"),
        roots,
        ["root_job_id"],
        "inner",
    )
    return joined.select("job_id", "cause", _add_hops("root_cause", col("cause.hops")))


def _add_hops(cause_col: str, hops: Column | int) -> Column:
    return col(cause_col).withField("hops", col(f"{cause_col}.hops") + hops)


def _get_first_failures(timeline: DataFrame, now: datetime, hours: int) -> DataFrame:
    failures = views.get_recent_failures(timeline, now, hours)
    return failures.groupBy("job_id").agg(
        F.min("period_start_time").alias("first_failure_at")
    )
