"""Analyze the dependencies of current tasks. All jobs are processed as one graph, so job size is not limited."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from jobscope.analytics import views
from jobscope.functions.states import is_tombstone
from jobscope.operators import graph
from jobscope.operators.joins import lookup_join
from jobscope.operators.similarity import group_identical_sets
from jobscope.storage import materialize, save_step

_TASK_KEY_COLUMNS = ["job_id", "task_key"]


def find_invalid_dependencies(tasks: DataFrame) -> DataFrame:
    """Return dependencies of current tasks on themselves, on deleted tasks, or on tasks their job never had."""
    error_type = (
        when(col("dependency") == col("task_key"), "self")
        .when(col("is_deleted"), "deleted")
        .when(col("is_deleted").isNull(), "unknown")
    )
    invalid = _with_dependency_state(tasks).filter(
        col("dependency").isNotNull() & error_type.isNotNull()
    )
    return invalid.select(*_TASK_KEY_COLUMNS, "dependency", error_type.alias("fault"))


def compute_task_levels(tasks: DataFrame) -> DataFrame:
    """Return each task's topological level as `stage`. Tasks in or downstream of a cycle are blocked and get null."""
    dependencies = _get_valid_dependencies(tasks)
    nodes = dependencies.filter("dependency IS NULL").select(
        _task_node("task_key").alias("node")
    )
    levels = graph.topological_levels(
        nodes,
        _build_edges(dependencies, "dependency", "task_key"),
        family=col("node.job_id"),
    )
    return levels.select(
        "node.*", isnull("level").alias("is_blocked"), col("level").alias("stage")
    )


def compute_upstream_closure(tasks: DataFrame) -> DataFrame:
    """Return each task's transitive dependencies with the minimum hop count. A task in a cycle depends on itself."""
    edges = _build_edges(_get_valid_dependencies(tasks), "task_key", "dependency")
    distances = graph.distances_from_each_origin(edges.toDF("origin", "node"), edges)
    return distances.select(
        "origin.*",
        col("node.task_key").alias("upstream_key"),
        (col("hops") + 1).alias("hops"),
    )


def find_duplicate_graphs(tasks: DataFrame, min_tasks: int = 2) -> DataFrame:
    """Return groups of jobs with identical tasks and dependencies, such as leftover development copies."""
    dependencies = materialize(_explode_dependencies(tasks))
    items = dependencies.select(
        col("job_id").alias("id"),
        to_json(array("task_key", "dependency")).alias("item"),
    )
    duplicates = (
        group_identical_sets(items)
        .filter("group_size > 1")
        .select(col("id").alias("job_id"), "group_id", "group_size")
    )
    task_counts = (
        dependencies.filter("dependency IS NULL")
        .groupBy("job_id")
        .agg(count("*").alias("task_count"))
    )
    return duplicates.join(task_counts.filter(col("task_count") >= min_tasks), "job_id")


def _get_latest_task_states(tasks: DataFrame) -> DataFrame:
    """Return each task's latest change. A deletion takes precedence over an edit with the same timestamp."""
    return views.get_latest_task_versions(tasks, is_tombstone().alias("is_deleted"))


def _explode_dependencies(tasks: DataFrame) -> DataFrame:
    """Return (job_id, task_key, dependency) per dependency of each current task, plus a null-dependency row per task.

    If several rows tie for a task's latest change, their dependencies are unioned.
    """
    current_tasks = _get_latest_task_states(tasks).filter(~col("is_deleted"))
    latest_rows = lookup_join(
        tasks, current_tasks, [*_TASK_KEY_COLUMNS, "change_time"], "semi"
    )
    dependency_keys = array_append(
        coalesce("depends_on_keys", array()), lit(None).cast("string")
    )
    return latest_rows.select(
        *_TASK_KEY_COLUMNS, explode(dependency_keys).alias("dependency")
    ).distinct()


def _with_dependency_state(tasks: DataFrame) -> DataFrame:
    """Explode dependencies and add each one's `is_deleted` flag, which is null if the job never had that task."""
    states = _get_latest_task_states(tasks).select(
        "job_id", col("task_key").alias("dependency"), "is_deleted"
    )
    return lookup_join(_explode_dependencies(tasks), states, ["job_id", "dependency"])


def _get_valid_dependencies(tasks: DataFrame) -> DataFrame:
    """Return the `_explode_dependencies` rows, excluding dependencies on deleted or unknown tasks."""
    return save_step(
        _with_dependency_state(tasks)
        .filter("dependency IS NULL OR NOT is_deleted")
        .drop("is_deleted")
    )


def _task_node(key_column: str) -> Column:
    return struct("job_id", col(key_column).alias("task_key"))


def _build_edges(
    dependencies: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    return dependencies.filter("dependency IS NOT NULL").select(
        _task_node(src_column).alias("src"), _task_node(dst_column).alias("dst")
    )
