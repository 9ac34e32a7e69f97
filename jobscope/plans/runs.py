"""Plans for run outcomes, durations and concurrency."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from jobscope.analytics import concurrency, durations, failures
from jobscope.answering.requests import get_latest_sla_limits
from jobscope.functions.times import timestamp_literal
from jobscope.incremental.daily import (
    ActiveJobSketches,
    DailyOutcomesTable,
    get_affected_dates,
)
from jobscope.incremental.loads import split_into_loads
from jobscope.incremental.run_table import RunTable
from jobscope.plans.defaults import SNAPSHOT_TIME, resolve_output_folder
from jobscope.sources import Sources


def assemble_runs(
    spark: SparkSession, data_dir: str, *, loads: int = 3, output: str | None = None
) -> DataFrame:
    """Incrementally merge the timeline into a persisted table with one row per run."""
    table = RunTable(spark, resolve_output_folder(spark, output))
    for batch in split_into_loads(
        Sources.in_folder(spark, data_dir).timeline, "period_start_time", loads
    ):
        table.apply(batch)
    return table.read()


def daily_job_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    output: str | None = None
) -> DataFrame:
    """Persist daily outcomes per job: backfill the history, then refresh the dates affected by the last day's rows."""
    timeline = Sources.in_folder(spark, data_dir).timeline
    is_new = greatest("period_start_time", "period_end_time") >= timestamp_literal(
        now - timedelta(days=1)
    )
    table = DailyOutcomesTable(spark, resolve_output_folder(spark, output))
    table.refresh(timeline.filter(~is_new))
    table.refresh(timeline, get_affected_dates(timeline.filter(is_new)))
    return table.read()


def approx_active_jobs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Persist one cardinality sketch per day, and use the sketches to estimate daily, weekly and monthly active jobs."""
    table = ActiveJobSketches(spark, resolve_output_folder(spark, output))
    table.refresh(Sources.in_folder(spark, data_dir).timeline)
    return table.estimates()


def job_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank jobs by failures, and measure how often each alternates between failure and success."""
    return failures.compute_job_reliability(Sources.in_folder(spark, data_dir).timeline)


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run failure reasons by week."""
    return failures.summarize_failure_reasons(
        Sources.in_folder(spark, data_dir).timeline
    )


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each job's consecutive failures into incidents, with the time to recovery."""
    return failures.find_failure_incidents(Sources.in_folder(spark, data_dir).timeline)


def repair_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each job's failed runs were retried, and how often the retries succeeded."""
    return failures.summarize_repair_outcomes(
        Sources.in_folder(spark, data_dir).timeline
    )


def sla_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each job met its most recently requested SLA limit."""
    sources = Sources.in_folder(spark, data_dir)
    return durations.compute_sla_attainment(
        sources.timeline, get_latest_sla_limits(sources.requests)
    )


def duration_trend(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compare each job's run durations in the last week with its earlier runs to detect slowdowns."""
    return durations.compute_duration_trend(
        Sources.in_folder(spark, data_dir).timeline, now
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate run duration quantiles for each job."""
    return durations.compute_duration_quantiles(
        Sources.in_folder(spark, data_dir).timeline
    )


def unfinished_runs(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find runs that are still in progress or stopped reporting without a result."""
    return durations.find_unfinished_runs(
        Sources.in_folder(spark, data_dir).timeline, now
    )


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that start a run before the previous one has ended."""
    return concurrency.find_overlapping_runs(
        Sources.in_folder(spark, data_dir).timeline
    )


def hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scheduler load for each hour."""
    return concurrency.compute_hourly_load(Sources.in_folder(spark, data_dir).timeline)
