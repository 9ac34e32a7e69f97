"""Plans for the nine lookups, covering all jobs or filtered to a single job."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobscope.analytics import lookups
from jobscope.analytics.lookups import DEFAULT_HISTORY_LENGTH, DEFAULT_LOOKBACK_HOURS
from jobscope.analytics.sql_functions import count_lookup_rows
from jobscope.plans.defaults import SLA_SECONDS, SNAPSHOT_TIME
from jobscope.sources import Sources


def job_id_by_name(
    spark: SparkSession, data_dir: str, *, name: str | None = None
) -> DataFrame:
    """Resolve each current job name to its job id."""
    return lookups.job_id_by_name(Sources.in_folder(spark, data_dir).jobs, name)


def job_creator(
    spark: SparkSession, data_dir: str, *, job_id: str | None = None
) -> DataFrame:
    """Return the creator of each job."""
    return lookups.job_creator(Sources.in_folder(spark, data_dir).jobs, job_id)


def job_status(
    spark: SparkSession, data_dir: str, *, job_id: str | None = None
) -> DataFrame:
    """Return the status of each job's latest run."""
    return lookups.job_status(Sources.in_folder(spark, data_dir).timeline, job_id)


def job_run_history(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = DEFAULT_HISTORY_LENGTH,
    job_id: str | None = None
) -> DataFrame:
    """Return the `n` most recent runs of each job."""
    return lookups.job_run_history(
        Sources.in_folder(spark, data_dir).timeline, n, job_id
    )


def failed_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    hours: int = DEFAULT_LOOKBACK_HOURS
) -> DataFrame:
    """List the failures within the lookback window, newest first."""
    sources = Sources.in_folder(spark, data_dir)
    return lookups.failed_jobs(sources.timeline, sources.jobs, now, hours)


def job_sla(
    spark: SparkSession,
    data_dir: str,
    *,
    expected_seconds: int = SLA_SECONDS,
    job_id: str | None = None
) -> DataFrame:
    """Check whether each job's latest finished run met the SLA."""
    return lookups.job_sla(
        Sources.in_folder(spark, data_dir).timeline, expected_seconds, job_id
    )


def job_task_list(
    spark: SparkSession, data_dir: str, *, job_id: str | None = None
) -> DataFrame:
    """List each job's tasks and their direct dependencies."""
    return lookups.job_task_list(Sources.in_folder(spark, data_dir).tasks, job_id)


def job_schedule(
    spark: SparkSession, data_dir: str, *, job_id: str | None = None
) -> DataFrame:
    """Return each job's trigger and whether it is paused."""
    return lookups.job_schedule(Sources.in_folder(spark, data_dir).jobs, job_id)


def job_lineage(
    spark: SparkSession, data_dir: str, *, job_id: str | None = None
) -> DataFrame:
    """List the tables that each job read and wrote, by day."""
    return lookups.job_lineage(Sources.in_folder(spark, data_dir).lineage, job_id)


def sql_functions(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    expected_seconds: int = SLA_SECONDS
) -> DataFrame:
    """Register the lookups as SQL table functions, and return the row count of each."""
    return count_lookup_rows(Sources.in_folder(spark, data_dir), now, expected_seconds)
