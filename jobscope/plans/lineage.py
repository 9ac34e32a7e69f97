"""Plans for table usage, data lineage and failure propagation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobscope.analytics import data_flow, governance, recovery, table_use
from jobscope.analytics.lookups import DEFAULT_LOOKBACK_HOURS
from jobscope.plans.defaults import SNAPSHOT_TIME
from jobscope.sources import Sources


def table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the readers and writers of each table."""
    return table_use.summarize_table_usage(Sources.in_folder(spark, data_dir).lineage)


def stale_job_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs whose input table was more than a week stale when they last read it."""
    return table_use.find_stale_inputs(Sources.in_folder(spark, data_dir).lineage)


def job_dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive dependencies between upstream and downstream jobs from table lineage."""
    return table_use.find_job_dependencies(Sources.in_folder(spark, data_dir).lineage)


def similar_jobs(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Find pairs of jobs that use nearly the same tables."""
    return table_use.find_similar_jobs(
        Sources.in_folder(spark, data_dir).lineage, threshold
    )


def lineage_drift(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find tables that a job started or stopped using in the last two weeks."""
    return table_use.detect_lineage_drift(
        Sources.in_folder(spark, data_dir).lineage, now
    )


def user_access_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each user's read and write access for auditing."""
    return table_use.build_user_access_rollup(
        Sources.in_folder(spark, data_dir).lineage
    )


def failure_downstream_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    hours: int = DEFAULT_LOOKBACK_HOURS
) -> DataFrame:
    """Find downstream tables that may be stale because of recent failures."""
    sources = Sources.in_folder(spark, data_dir)
    return data_flow.find_tables_downstream_of_failures(
        sources.timeline, sources.lineage, now, hours
    )


def failure_root_causes(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    hours: int = DEFAULT_LOOKBACK_HOURS
) -> DataFrame:
    """Find the upstream job that is the likely root cause for each recently failed job."""
    sources = Sources.in_folder(spark, data_dir)
    return data_flow.find_failure_root_causes(
        sources.timeline, sources.lineage, now, hours
    )


def plan_job_reruns(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    hours: int = DEFAULT_LOOKBACK_HOURS
) -> DataFrame:
    """List the jobs to rerun after recent failures, grouped into waves in dependency order."""
    sources = Sources.in_folder(spark, data_dir)
    return recovery.plan_reruns(
        sources.jobs, sources.timeline, sources.lineage, now, hours
    )


def table_root_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each table's lineage back to its root sources."""
    return data_flow.find_root_sources(Sources.in_folder(spark, data_dir).lineage)


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the table lineage graph."""
    return data_flow.find_connected_components(
        Sources.in_folder(spark, data_dir).lineage
    )


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tables that form cycles in the lineage graph."""
    return data_flow.find_cycles(Sources.in_folder(spark, data_dir).lineage)


def table_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each table's importance to its downstream dependents using PageRank."""
    return data_flow.compute_table_pagerank(Sources.in_folder(spark, data_dir).lineage)


def identity_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that accessed tables under an identity other than their configured one."""
    sources = Sources.in_folder(spark, data_dir)
    return governance.find_identity_mismatches(sources.lineage, sources.jobs)


def orphaned_tables(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find tables that are still read but are not refreshed by any active job."""
    sources = Sources.in_folder(spark, data_dir)
    return governance.find_orphaned_tables(sources.lineage, sources.jobs, now)


def write_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that write to the same table within minutes of each other."""
    return governance.find_write_conflicts(Sources.in_folder(spark, data_dir).lineage)
