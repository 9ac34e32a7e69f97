"""Plan job reruns in dependency order after failures."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    when,
)

from jobscope.analytics import lookups, views
from jobscope.analytics.table_use import get_distinct_table_accesses
from jobscope.operators import graph
from jobscope.storage import save_step

_JOB_NODE_ID_OFFSET = -(1 << 62)


def plan_reruns(
    jobs: DataFrame,
    timeline: DataFrame,
    lineage: DataFrame,
    now: datetime,
    hours: int = lookups.DEFAULT_LOOKBACK_HOURS,
) -> DataFrame:
    """Return (job_id, is_broken, group_id, wave) for every broken job and all its transitive downstream jobs.

    A job is broken if its latest finished run failed in the last `hours`. Deleted jobs are excluded. Jobs in a
    dependency cycle form a group, identified by its lowest job id. A group's `wave` is 0 if it has no upstream
    group in the plan, and otherwise one more than the highest upstream wave.

    The graph is bipartite, with both jobs and tables as nodes, which avoids joining a table's writers to its readers.
    Node ids are integers to keep the many intermediate results small. Job nodes are negative and ordered by job id.
    """
    generated_id = monotonically_increasing_id()
    job_nodes = save_step(
        views.live_jobs(jobs)
        .orderBy("job_id")
        .select("job_id", (generated_id + _JOB_NODE_ID_OFFSET).alias("node"))
    )
    failed_jobs = views.get_recent_failures(
        lookups.last_finished(timeline), now, hours
    ).join(job_nodes.hint("merge"), "job_id")
    accesses = save_step(
        graph.shuffle_join(
            get_distinct_table_accesses(lineage), job_nodes, ["job_id"], "inner"
        ).drop("job_id")
    )
    table_nodes = save_step(
        accesses.select("table_name").distinct().withColumn("table", generated_id)
    )
    endpoints = when(col("access") == views.WRITE, array("node", "table")).otherwise(
        array("table", "node")
    )
    accesses = graph.shuffle_join(accesses, table_nodes, ["table_name"], "inner")
    edges = save_step(
        accesses.select(endpoints[0].alias("src"), endpoints[1].alias("dst"))
    )

    affected = graph.distances_from_nearest_origin(
        failed_jobs.select("node", lit(0).alias("origin")), edges
    )
    edges = save_step(
        graph.shuffle_join(
            edges, affected.select(col("node").alias("src")), ["src"], "semi"
        )
    )
    with_components = affected.join(
        graph.strongly_connected_components(edges).hint("merge"), "node", "left"
    )
    members = with_components.select(
        "node", coalesce("component", "node").alias("component")
    )
    groups = save_step(graph.relabel_components(members))

    # Job nodes sort before table nodes, so a group is labelled with a table id only if that table is its sole member.
    group_edges = graph.contract_edges(edges, groups.drop("size")).distinct()
    waves = graph.longest_paths(
        groups.select(col("component").alias("node")).distinct(),
        group_edges.withColumn("length", (col("dst") < 0).cast("int")),
    )
    group_waves = waves.toDF("component", "wave").join(
        job_nodes.toDF("group_id", "component").hint("merge"), "component"
    )
    rerun_plan = graph.shuffle_join(
        groups.filter("node < 0"), group_waves, ["component"], "inner"
    )
    rerun_plan = rerun_plan.join(affected.hint("merge"), "node").join(
        job_nodes.hint("merge"), "node"
    )
    return rerun_plan.select(
        "job_id", (col("hops") == 0).alias("is_broken"), "group_id", "wave"
    )
