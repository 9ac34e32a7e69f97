"""Plans for the task dependency graphs within jobs."""

from pyspark.sql import DataFrame, SparkSession

from jobscope.analytics import task_graphs
from jobscope.sources import Sources


def task_dependency_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find task dependencies that can never be satisfied."""
    return task_graphs.find_invalid_dependencies(
        Sources.in_folder(spark, data_dir).tasks
    )


def task_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topological levels, showing which tasks can run in parallel and which are blocked by a cycle."""
    return task_graphs.compute_task_levels(Sources.in_folder(spark, data_dir).tasks)


def task_upstream_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of each task's upstream dependencies."""
    return task_graphs.compute_upstream_closure(
        Sources.in_folder(spark, data_dir).tasks
    )


def cloned_task_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs with identical task graphs."""
    return task_graphs.find_duplicate_graphs(Sources.in_folder(spark, data_dir).tasks)
