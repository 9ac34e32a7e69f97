"""The nine job lookup queries. Each covers all jobs in one pass; a job id filter is pushed down to the scan.

Deleted jobs and tasks are included unless `exclude_deleted` is set.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, nullifzero

from jobscope.analytics import views
from jobscope.functions.states import (
    FAILED_STATES,
    duration_or_zero,
    has_result,
    is_tombstone,
    is_within_limit,
)
from jobscope.functions.text import blank_to_null, format_dependencies
from jobscope.operators.joins import lookup_join
from jobscope.operators.ranking import max_row_per_key, top_n_per_key

DEFAULT_HISTORY_LENGTH = 5
DEFAULT_LOOKBACK_HOURS = 24

HISTORY_ORDER = (
    "period_start_time",
    "run_id",
    "result_state",
    "trigger_type",
    "run_duration_seconds",
    "termination_code",
)


def job_id_by_name(
    jobs: DataFrame, name: str | None = None, exclude_deleted: bool = False
) -> DataFrame:
    """Return each job's current name and id. Former names never match, and several jobs may share a name."""
    get_latest_versions = (
        views.live_jobs if exclude_deleted else views.newest_job_version
    )
    name_filter = col("name").isNotNull() if name is None else col("name") == name
    return (
        get_latest_versions(jobs, "name").filter(name_filter).select("name", "job_id")
    )


def job_creator(
    jobs: DataFrame, job_id: str | None = None, exclude_deleted: bool = False
) -> DataFrame:
    """Return each job's creator, based only on its latest version."""
    get_latest_versions = (
        views.live_jobs if exclude_deleted else views.newest_job_version
    )
    return get_latest_versions(
        _filter_by_job_id(jobs, job_id), *views.CREATOR_COLUMNS
    ).select("job_id", views.job_creator_column())


def job_status(timeline: DataFrame, job_id: str | None = None) -> DataFrame:
    """Return each job's latest timeline row, whether or not the run has finished."""
    run_cols = ["run_id", "result_state", "trigger_type"]
    time_cols = ["period_start_time", "period_end_time"]
    latest_rows = max_row_per_key(
        _filter_by_job_id(timeline, job_id),
        ["job_id"],
        "period_start_time",
        *run_cols,
        "period_end_time",
        "run_duration_seconds",
    )
    return latest_rows.select(
        "job_id", *run_cols, *time_cols, duration_or_zero().alias("duration_seconds")
    )


def history_sort_order() -> list[Column]:
    """Return the run history sort order: newest first, with the other output columns as tiebreakers."""
    return [desc(column) for column in HISTORY_ORDER]


def history_columns() -> list[Column | str]:
    """Return the run history output columns. The timeline rows must already have a `run_rank`."""
    run_cols = ["run_id", "result_state", "trigger_type", "period_start_time"]
    return [
        "job_id",
        "run_rank",
        *run_cols,
        duration_or_zero().alias("duration_seconds"),
        "termination_code",
    ]


def job_run_history(
    timeline: DataFrame,
    n: int | Column = DEFAULT_HISTORY_LENGTH,
    job_id: str | None = None,
) -> DataFrame:
    """Return each job's latest `n` timeline rows, ranked from 1. Unfinished and duplicate rows count toward `n`.

    `n` may be a column of `timeline` that sets a per-job limit.
    """
    if isinstance(n, int) and n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    history = _filter_by_job_id(timeline, job_id).drop("period_end_time")
    return top_n_per_key(
        history, ["job_id"], history_sort_order(), n, "run_rank"
    ).select(*history_columns())


def build_failure_log(failures: DataFrame, jobs: DataFrame) -> DataFrame:
    """Label failed timeline rows with their job's current name."""
    labelled = views.with_job_label(failures, views.get_current_names(jobs))
    return labelled.select(
        "job_id", "job_label", "result_state", "period_start_time", "termination_code"
    )


def failed_jobs(
    timeline: DataFrame,
    jobs: DataFrame,
    now: datetime,
    hours: int = DEFAULT_LOOKBACK_HOURS,
    job_id: str | None = None,
    states: Sequence[str] = FAILED_STATES,
    exclude_deleted: bool = False,
) -> DataFrame:
    """Return all failures in the last `hours`, newest first. A job appears once per failure."""
    failures = views.get_recent_failures(
        _filter_by_job_id(timeline, job_id), now, hours, states
    )
    jobs = _filter_by_job_id(jobs, job_id)
    if exclude_deleted:
        deleted_jobs = views.newest_job_version(
            jobs, is_tombstone().alias("is_deleted")
        ).filter("is_deleted")
        failures = lookup_join(failures, deleted_jobs, ["job_id"], "anti")
    return build_failure_log(failures, jobs).orderBy(
        desc("period_start_time"), "job_id"
    )


def last_finished(timeline: DataFrame) -> DataFrame:
    """Return each job's latest timeline row that has a result."""
    finished = timeline.filter(has_result())
    return max_row_per_key(
        finished,
        ["job_id"],
        "period_start_time",
        "run_id",
        "result_state",
        "run_duration_seconds",
    )


def job_sla(
    timeline: DataFrame, expected_seconds: int | Column, job_id: str | None = None
) -> DataFrame:
    """Check whether each job's latest finished run took at most `expected_seconds`, regardless of its result."""
    limit = lit(expected_seconds).cast("long")
    return last_finished(_filter_by_job_id(timeline, job_id)).select(
        "job_id",
        "result_state",
        "period_start_time",
        duration_or_zero().alias("duration_seconds"),
        limit.alias("expected_seconds"),
        is_within_limit(limit).alias("compliant"),
    )


def job_task_list(
    tasks: DataFrame, job_id: str | None = None, exclude_deleted: bool = False
) -> DataFrame:
    """Return each job's tasks and their direct dependencies. Deleted tasks use their last version before deletion."""
    versions = _filter_by_job_id(
        tasks if exclude_deleted else views.drop_tombstones(tasks), job_id
    )
    latest_versions = views.get_latest_task_versions(
        versions,
        is_tombstone().alias("is_deleted"),
        format_dependencies().alias("depends_on"),
    )
    return latest_versions.filter(~col("is_deleted")).select(
        "job_id", "task_key", "depends_on"
    )


def job_schedule(
    jobs: DataFrame, job_id: str | None = None, exclude_deleted: bool = False
) -> DataFrame:
    """Return each job's trigger settings. A job without a trigger type is manual, regardless of leftover settings.

    Deleted jobs use their last version before deletion.
    """
    versions = _filter_by_job_id(
        jobs if exclude_deleted else views.drop_tombstones(jobs), job_id
    )
    latest_versions = views.live_jobs(
        versions,
        "trigger_type",
        "paused",
        *views.cron_columns(),
        *views.periodic_columns(),
    )
    settings = latest_versions.drop("job_id", "change_time").columns
    return latest_versions.select(
        "job_id", blank_to_null("trigger_type").isNull().alias("is_manual"), *settings
    )


def has_cron() -> Column:
    """Check whether a `job_schedule` row is non-manual and has a cron expression."""
    return ~col("is_manual") & blank_to_null("cron").isNotNull()


def has_interval() -> Column:
    """Check whether a `job_schedule` row is non-manual and has a non-zero periodic interval."""
    return ~col("is_manual") & nullifzero("periodic_interval").isNotNull()


def build_lineage_edges(lineage: DataFrame) -> DataFrame:
    """Return the distinct (job, source, target, user, date) combinations from job lineage events."""
    return (
        views.get_job_events(lineage)
        .select(
            "job_id",
            views.SOURCE_TABLE_COLUMN,
            views.TARGET_TABLE_COLUMN,
            "created_by",
            "event_date",
        )
        .distinct()
    )


def job_lineage(lineage: DataFrame, job_id: str | None = None) -> DataFrame:
    """Return the tables each job read and wrote, with the user and date, newest first within each job."""
    edges = _filter_by_job_id(build_lineage_edges(lineage), job_id)
    return edges.orderBy(
        "job_id",
        desc("event_date"),
        views.SOURCE_TABLE_COLUMN,
        views.TARGET_TABLE_COLUMN,
    )


def _filter_by_job_id(df: DataFrame, job_id: str | None) -> DataFrame:
    return df if job_id is None else df.filter(col("job_id") == job_id)
