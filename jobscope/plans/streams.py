"""Plans that backfill each streaming job by replaying its full input in several micro-batches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobscope.plans.defaults import SNAPSHOT_TIME, resolve_output_folder
from jobscope.sources import Sources
from jobscope.streaming.backfill import backfill
from jobscope.streaming.lineage import FailedRunWrites, LineageEdges
from jobscope.streaming.questions import AnswerStream, ThreadSessions
from jobscope.streaming.runs import FailureWindows, RunAlerts, StatusBoard
from jobscope.streaming.tasks import CurrentTasks


def answer_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    output: str | None = None
) -> DataFrame:
    """Answer questions as they arrive, persisting thread state across micro-batches and restarts."""
    sources = Sources.in_folder(spark, data_dir)
    return backfill(
        AnswerStream(sources, resolve_output_folder(spark, output), clock=lambda: now),
        sources,
    )


def stream_thread_sessions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally sessionize the activity in each thread."""
    return backfill(
        ThreadSessions(spark, resolve_output_folder(spark, output)),
        Sources.in_folder(spark, data_dir),
    )


def stream_job_status(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain a table with the latest status of each job."""
    return backfill(
        StatusBoard(spark, resolve_output_folder(spark, output)),
        Sources.in_folder(spark, data_dir),
    )


def stream_run_alerts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Emit one alert for each failure and each run that takes over an hour."""
    sources = Sources.in_folder(spark, data_dir)
    return backfill(
        RunAlerts(spark, resolve_output_folder(spark, output), sources.jobs), sources
    )


def stream_failure_windows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain failure counts over 24-hour windows that slide hourly."""
    return backfill(
        FailureWindows(spark, resolve_output_folder(spark, output)),
        Sources.in_folder(spark, data_dir),
    )


def stream_current_tasks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain a table of current tasks."""
    return backfill(
        CurrentTasks(spark, resolve_output_folder(spark, output)),
        Sources.in_folder(spark, data_dir),
    )


def stream_lineage_edges(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain a deduplicated table of each job's lineage edges."""
    return backfill(
        LineageEdges(spark, resolve_output_folder(spark, output)),
        Sources.in_folder(spark, data_dir),
    )


def stream_failed_run_writes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flag the tables that failed runs wrote to."""
    return backfill(
        FailedRunWrites(spark, resolve_output_folder(spark, output)),
        Sources.in_folder(spark, data_dir),
    )
