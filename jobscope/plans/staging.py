"""Plans that expose the lookups' intermediate tables, for exploring the data or debugging an answer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_json, when

from jobscope.analytics import lookups, views
from jobscope.analytics.lookups import DEFAULT_LOOKBACK_HOURS
from jobscope.answering import reports, tools
from jobscope.answering.answers import as_requests, store_answers
from jobscope.answering.facts import Facts
from jobscope.answering.requests import get_distinct_calls
from jobscope.functions import states, text
from jobscope.functions.times import (
    timestamp_literal,
    lookback_cutoff,
    whole_seconds_between,
)
from jobscope.operators.joins import lookup_join
from jobscope.operators.ordered import with_row_number
from jobscope.plans.defaults import SLA_SECONDS, SNAPSHOT_TIME, resolve_output_folder
from jobscope.sources import Sources

_PERIOD_KEYS = ("job_id", "run_id", "period_start_time")


def job_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated job change log, with the trigger settings flattened into columns."""
    jobs = Sources.in_folder(spark, data_dir).jobs
    return jobs.select("*", *views.cron_columns(), *views.periodic_columns()).drop(
        "trigger"
    )


def run_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated run timeline."""
    return Sources.in_folder(spark, data_dir).timeline


def task_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated task change log, with each dependency list serialized as JSON."""
    return Sources.in_folder(spark, data_dir).tasks.withColumn(
        "depends_on_keys", to_json("depends_on_keys")
    )


def lineage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated lineage events, with the job and run ids flattened into columns."""
    return (
        Sources.in_folder(spark, data_dir)
        .lineage.select("*", "entity_metadata.job_info.*")
        .drop("entity_metadata")
    )


def threaded_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated questions, filling in missing thread ids with the default."""
    return Sources.in_folder(spark, data_dir).questions.withColumn(
        "thread_id", text.thread_or_default()
    )


def delivered_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    output: str | None = None
) -> DataFrame:
    """Persist the answers, and read back the full response to each request as numbered chunks."""
    sources = Sources.in_folder(spark, data_dir)
    stored_answers = store_answers(
        as_requests(sources.questions),
        sources,
        resolve_output_folder(spark, output),
        now,
    )
    return stored_answers.in_full().select("request_id", "piece_no", "piece")


def run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result state and termination code of each period."""
    return Sources.in_folder(spark, data_dir).timeline.select(
        *_PERIOD_KEYS, "result_state", "termination_code"
    )


def trigger_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cron and periodic settings of each job version."""
    jobs = Sources.in_folder(spark, data_dir).jobs
    return jobs.select(
        "job_id", "change_time", *views.cron_columns(), *views.periodic_columns()
    )


def job_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage events generated by jobs."""
    return views.get_job_events(Sources.in_folder(spark, data_dir).lineage).select(
        "job_id",
        views.event_run_id(),
        views.SOURCE_TABLE_COLUMN,
        views.TARGET_TABLE_COLUMN,
        "created_by",
        "event_date",
        "event_time",
    )


def asked_job_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage events of the jobs whose lineage was requested."""
    lineage_calls = get_distinct_calls(
        Sources.in_folder(spark, data_dir).requests, tools.LINEAGE
    )
    return lookup_join(job_events(spark, data_dir), lineage_calls, ["job_id"], "semi")


def failed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeline rows with a failure state."""
    return Sources.in_folder(spark, data_dir).timeline.filter(states.is_failure())


def recent_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    hours: int = DEFAULT_LOOKBACK_HOURS
) -> DataFrame:
    """Return the timeline rows that start within the lookback window."""
    return Sources.in_folder(spark, data_dir).timeline.filter(
        col("period_start_time") >= lookback_cutoff(now, hours)
    )


def closing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeline rows that have a result state."""
    return Sources.in_folder(spark, data_dir).timeline.filter(states.has_result())


def job_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job change log without tombstones."""
    return views.drop_tombstones(job_log(spark, data_dir)).drop("delete_time")


def labelled_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each timeline row with its job's current name."""
    sources = Sources.in_folder(spark, data_dir)
    return views.with_job_label(
        sources.timeline.select(*_PERIOD_KEYS, "result_state"),
        views.get_current_names(sources.jobs),
    )


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job lineage events, deduplicated by edge and day."""
    return lookups.build_lineage_edges(Sources.in_folder(spark, data_dir).lineage)


def newest_job_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change record for each job."""
    jobs = Sources.in_folder(spark, data_dir).jobs
    return views.newest_job_version(
        jobs, "delete_time", "name", *views.CREATOR_COLUMNS, "trigger_type", "paused"
    )


def newest_task_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change record for each task."""
    tasks = Sources.in_folder(spark, data_dir).tasks
    return views.get_latest_task_versions(
        tasks, "delete_time", text.format_dependencies().alias("depends_on")
    )


def ranked_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each job's timeline rows from newest to oldest."""
    timeline = Sources.in_folder(spark, data_dir).timeline
    return with_row_number(
        timeline, ["job_id"], lookups.history_sort_order(), "run_rank"
    ).select(*lookups.history_columns())


def periods_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full timeline, sorted newest first."""
    return Sources.in_folder(spark, data_dir).timeline.orderBy(
        *lookups.history_sort_order()
    )


def last_finished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeline row of each job's latest finished run, as used by the SLA check."""
    return lookups.last_finished(Sources.in_folder(spark, data_dir).timeline)


def asked_run_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the underlying rows for each requested run history."""
    sources = Sources.in_folder(spark, data_dir)
    return Facts(sources).history(get_distinct_calls(sources.requests, tools.HISTORY))


def name_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job that each name resolves to, and the number of jobs with that name."""
    return views.build_name_index(Sources.in_folder(spark, data_dir).jobs)


def request_cutoffs(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each failed-jobs request's lookback cutoff in epoch seconds, and as a timestamp if in `datetime` range."""
    failed_job_requests = Sources.in_folder(spark, data_dir).requests.filter(
        col("tool") == tools.FAILED_JOBS
    )
    hours = coalesce("hours", lit(DEFAULT_LOOKBACK_HOURS))
    cutoff = lookback_cutoff(now, hours)
    return failed_job_requests.select(
        "request_id",
        hours.alias("hours"),
        whole_seconds_between(timestamp_literal(datetime(1970, 1, 1)), cutoff).alias(
            "cutoff_seconds"
        ),
        when(
            cutoff.between(
                timestamp_literal(datetime.min), timestamp_literal(datetime.max)
            ),
            cutoff,
        ).alias("cutoff"),
    )


def version_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creator recorded in each job version."""
    return Sources.in_folder(spark, data_dir).jobs.select(
        "job_id", "change_time", views.job_creator_column()
    )


def period_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each timeline row, as shown in reports."""
    timeline = Sources.in_folder(spark, data_dir).timeline
    return timeline.select(
        *_PERIOD_KEYS, states.duration_or_zero().alias("duration_seconds")
    )


def period_verdicts(
    spark: SparkSession, data_dir: str, *, expected_seconds: int = SLA_SECONDS
) -> DataFrame:
    """Evaluate SLA compliance for each timeline row that has a result state."""
    sla_limit = lit(expected_seconds)
    return closing_periods(spark, data_dir).select(
        *_PERIOD_KEYS,
        states.is_within_limit(sla_limit).alias("compliant"),
        reports.sla_status_label(sla_limit).alias("verdict")
    )


def version_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dependencies of each task version, formatted as in reports."""
    tasks = Sources.in_folder(spark, data_dir).tasks
    return tasks.select(
        "job_id",
        "task_key",
        "change_time",
        text.format_dependencies().alias("depends_on"),
    )


def schedule_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the schedule types (manual, cron, interval) that apply to each job."""
    return lookups.job_schedule(Sources.in_folder(spark, data_dir).jobs).select(
        "job_id",
        "is_manual",
        lookups.has_cron().alias("has_cron"),
        lookups.has_interval().alias("has_interval"),
    )


def displayed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeline with every column formatted as in reports."""
    timeline = Sources.in_folder(spark, data_dir).timeline
    return timeline.withColumns(
        {
            field.name: text.format_value(col(field.name), field.dataType)
            for field in timeline.schema
        }
    )


def history_listings(
    spark: SparkSession, data_dir: str, *, n: int = lookups.DEFAULT_HISTORY_LENGTH
) -> DataFrame:
    """Build the run history report for every job, whether or not it was requested."""
    runs = lookups.job_run_history(Sources.in_folder(spark, data_dir).timeline, n)
    return reports.format_run_history(runs.withColumn("n", lit(n)))
