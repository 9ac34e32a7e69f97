"""Plans for job inventory, change history and schedules."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobscope.analytics import inventory, job_history, schedules
from jobscope.incremental.current_jobs import CurrentJobsTable
from jobscope.incremental.loads import split_into_loads
from jobscope.plans.defaults import SNAPSHOT_TIME, resolve_output_folder
from jobscope.sources import Sources
from jobscope.sources.profile import profile_tables
from jobscope.storage import KeyedTable


def check_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of the metadata tables, and count their missing values and duplicate rows."""
    return profile_tables(Sources.in_folder(spark, data_dir).check_metadata())


def job_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inventory with one row per job."""
    sources = Sources.in_folder(spark, data_dir)
    return inventory.build_job_overview(
        sources.jobs, sources.timeline, sources.tasks, sources.lineage
    )


def creator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize jobs, failures and run time by creator."""
    sources = Sources.in_folder(spark, data_dir)
    return inventory.build_creator_scorecard(sources.jobs, sources.timeline)


def unknown_job_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job ids that are referenced by other tables but missing from the job change log."""
    sources = Sources.in_folder(spark, data_dir)
    return inventory.find_unknown_job_references(
        sources.jobs, sources.timeline, sources.tasks, sources.lineage
    )


def dormant_jobs(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find jobs that have been inactive for 30 days and are candidates for removal."""
    sources = Sources.in_folder(spark, data_dir)
    return inventory.find_inactive_jobs(sources.jobs, sources.timeline, now)


def merge_current_jobs(
    spark: SparkSession, data_dir: str, *, loads: int = 3, output: str | None = None
) -> DataFrame:
    """Incrementally merge the change log into a persisted table of current jobs."""
    table = CurrentJobsTable(spark, resolve_output_folder(spark, output))
    for batch in split_into_loads(
        Sources.in_folder(spark, data_dir).jobs, "change_time", loads
    ):
        table.apply(batch)
    return table.read()


def job_version_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Persist every job version with its validity interval (SCD Type 2)."""
    table = KeyedTable(
        spark, resolve_output_folder(spark, output), ["job_id", "version_no"]
    )
    table.replace_groups(
        job_history.build_version_history(Sources.in_folder(spark, data_dir).jobs),
        ["job_id"],
    )
    return table.read()


def job_setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change to a job's settings, with the old and new values."""
    return job_history.find_setting_changes(Sources.in_folder(spark, data_dir).jobs)


def runs_as_of_job_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run to the job version in effect at its start time (as-of join)."""
    sources = Sources.in_folder(spark, data_dir)
    return job_history.join_runs_to_job_versions(sources.timeline, sources.jobs)


def change_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each job change increased the job's failure rate."""
    sources = Sources.in_folder(spark, data_dir)
    return job_history.compute_change_failure_impact(sources.jobs, sources.timeline)


def overdue_periodic_jobs(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find periodic jobs whose next run is overdue."""
    sources = Sources.in_folder(spark, data_dir)
    return schedules.find_overdue_periodic_jobs(sources.jobs, sources.timeline, now)


def missed_cron_runs(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count each cron job's scheduled and missed runs in the last week."""
    sources = Sources.in_folder(spark, data_dir)
    return schedules.find_missed_cron_runs(sources.jobs, sources.timeline, now)


def upcoming_cron_runs(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each cron job's next run time and its number of scheduled runs in the coming week."""
    return schedules.find_upcoming_cron_runs(
        Sources.in_folder(spark, data_dir).jobs, now
    )
