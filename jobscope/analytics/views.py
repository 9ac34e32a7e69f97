"""Base views over the four metadata tables, shared by the lookups and analyses."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, inline, lit, struct, when

from jobscope.functions.states import (
    FAILED_STATES,
    has_result,
    is_failure,
    is_success,
    is_tombstone,
)
from jobscope.functions.text import first_non_blank
from jobscope.functions.times import lookback_cutoff
from jobscope.operators.joins import lookup_join
from jobscope.operators.partitioning import deduplicate_rows
from jobscope.operators.ranking import max_row_per_key, top_n_per_key
from jobscope.sources.schemas import SCHEMAS

READ = "read"
WRITE = "write"
SOURCE_TABLE_COLUMN = "source_table_full_name"
TARGET_TABLE_COLUMN = "target_table_full_name"
UNKNOWN_USER = "Unknown"

# Columns that identify a job's creator, in order of precedence.
CREATOR_COLUMNS = ("creator_user_name", "run_as_user_name", "creator_id")


def newest_job_version(jobs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return job_id, change_time and `columns` from each job's latest row. Ties are broken by `columns`, descending."""
    return max_row_per_key(jobs, ["job_id"], "change_time", *columns)


def get_latest_task_versions(tasks: DataFrame, *columns: Column | str) -> DataFrame:
    """Like `newest_job_version`, but per (job_id, task_key), since task keys are only unique within a job."""
    return max_row_per_key(tasks, ["job_id", "task_key"], "change_time", *columns)


def get_latest_edits_and_tombstones(jobs: DataFrame) -> DataFrame:
    """Return each job's latest edits and latest tombstones, which is all that current-state lookups need."""
    flagged = jobs.withColumn("_is_deleted", is_tombstone())
    latest = top_n_per_key(
        flagged, ["job_id", "_is_deleted"], [desc("change_time")], 1, "_rank", ties=True
    )
    return latest.select(*jobs.columns)


def get_latest_periods(timeline: DataFrame, n: int | Column) -> DataFrame:
    """Return each job's latest `n` periods with a result and latest `n` without one, including ties.

    These rows cover the status, SLA and `n`-run history lookups. Adds `recency`, the 1-based rank within each group.
    """
    flagged = timeline.withColumn("_has_result", has_result())
    order_by = [desc("period_start_time"), desc("run_id")]
    return top_n_per_key(
        flagged, ["job_id", "_has_result"], order_by, n, "recency", ties=True
    ).drop("_has_result")


def drop_tombstones(change_log: DataFrame) -> DataFrame:
    """Filter deletion records out of a change log."""
    return change_log.filter(~is_tombstone())


def live_jobs(jobs: DataFrame, *columns: Column | str) -> DataFrame:
    """Like `newest_job_version`, but excludes deleted jobs. A deletion takes precedence over a simultaneous edit."""
    latest = newest_job_version(jobs, is_tombstone().alias("is_deleted"), *columns)
    return latest.filter(~col("is_deleted")).drop("is_deleted")


def get_current_names(jobs: DataFrame) -> DataFrame:
    """Return (job_id, name) from each job's latest row, including deleted jobs."""
    return newest_job_version(jobs, "name").drop("change_time")


def build_name_index(jobs: DataFrame) -> DataFrame:
    """Return (job_name, job_id, name_matches): each current name with its minimum job id and number of jobs."""
    named_jobs = get_current_names(jobs).filter(col("name") != "")
    return named_jobs.groupBy(col("name").alias("job_name")).agg(
        F.min("job_id").alias("job_id"), count("*").alias("name_matches")
    )


def with_job_label(df: DataFrame, job_names: DataFrame) -> DataFrame:
    """Add `job_label`: the job's name from `get_current_names`, falling back to its id. Unmatched rows are kept."""
    joined = lookup_join(df, job_names, ["job_id"])
    return joined.withColumn(
        "job_label", first_non_blank("name", otherwise=col("job_id"))
    ).drop("name")


def job_creator_column() -> Column:
    """Return the `creator` of a job version: the first non-blank of `CREATOR_COLUMNS`, or `UNKNOWN_USER`."""
    return first_non_blank(*CREATOR_COLUMNS, otherwise=UNKNOWN_USER).alias("creator")


def cron_columns() -> list[Column]:
    return [
        col("trigger.schedule.quartz_cron_expression").alias("cron"),
        col("trigger.schedule.timezone_id").alias("timezone"),
    ]


def periodic_columns() -> list[Column]:
    return [
        col("trigger.periodic.interval").alias("periodic_interval"),
        col("trigger.periodic.units").alias("periodic_units"),
    ]


def outcomes(timeline: DataFrame) -> DataFrame:
    """Return the timeline rows that have a result, deduplicated because a row may be delivered more than once."""
    return deduplicate_rows(
        timeline.filter(has_result()).select(*SCHEMAS["job_run_timeline"].names)
    )


def get_successes_with_valid_duration(timeline: DataFrame) -> DataFrame:
    """Return the successful outcomes with a positive duration."""
    return outcomes(timeline.filter(is_success() & (col("run_duration_seconds") > 0)))


def get_recent_failures(
    timeline: DataFrame,
    now: datetime,
    hours: int,
    states: Sequence[str] = FAILED_STATES,
) -> DataFrame:
    """Return failed periods that started at most `hours` before `now`, including any that started after `now`."""
    return timeline.filter(
        is_failure(states) & (col("period_start_time") >= lookback_cutoff(now, hours))
    )


def aggregate_runs(timeline: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate periods into one row per run, with `started_at` and any additional `aggregates`."""
    return timeline.groupBy("job_id", "run_id").agg(
        F.min("period_start_time").alias("started_at"), *aggregates
    )


def get_latest_start_times(timeline: DataFrame) -> DataFrame:
    """Return (job_id, last_start): each job's latest period start time, regardless of state."""
    return timeline.groupBy("job_id").agg(
        F.max("period_start_time").alias("last_start")
    )


def event_job_id() -> Column:
    """Return a lineage event's job id, or null for non-job events. Notebook events can also carry a job id."""
    return when(col("entity_type") == "JOB", col("entity_metadata.job_info.job_id"))


def get_job_events(lineage: DataFrame) -> DataFrame:
    """Return the lineage events produced by jobs, with the nested job id extracted as `job_id`."""
    job_id = col("entity_metadata.job_info.job_id")
    return lineage.filter(
        (col("entity_type") == "JOB") & job_id.isNotNull()
    ).withColumn("job_id", job_id)


def event_run_id() -> Column:
    """Return the run id of a job's lineage event."""
    return col("entity_metadata.job_info.job_run_id").alias("run_id")


def explode_table_accesses(events: DataFrame) -> DataFrame:
    """Explode events into one row per source or target table, adding `access` (read or write) and `table_name`."""
    access_structs = [
        struct(lit(access).alias("access"), col(column).alias("table_name"))
        for access, column in (
            (READ, SOURCE_TABLE_COLUMN),
            (WRITE, TARGET_TABLE_COLUMN),
        )
    ]
    return events.select("*", inline(array(*access_structs))).filter(
        col("table_name") != ""
    )


def get_read_events(events: DataFrame) -> DataFrame:
    """Return the events that read a table, with the source table added as `table_name`."""
    return events.filter(col(SOURCE_TABLE_COLUMN) != "").withColumn(
        "table_name", col(SOURCE_TABLE_COLUMN)
    )


def get_write_events(events: DataFrame) -> DataFrame:
    """Return the events that write a table, with the target table added as `table_name`."""
    return events.filter(col(TARGET_TABLE_COLUMN) != "").withColumn(
        "table_name", col(TARGET_TABLE_COLUMN)
    )
