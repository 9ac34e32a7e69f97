"""Plans that build one text report per distinct tool call in the `requests` table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobscope.answering import reports, tools
from jobscope.answering.calls import ReportBuilder
from jobscope.answering.facts import Facts
from jobscope.answering.requests import get_distinct_calls
from jobscope.plans.defaults import SNAPSHOT_TIME
from jobscope.sources import Sources


def report_job_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the job id for each requested name."""
    return _build_requested_reports(
        spark, data_dir, tools.JOB_ID, reports.job_id_report
    )


def report_creator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the creator of each requested job."""
    return _build_requested_reports(
        spark, data_dir, tools.CREATOR, reports.creator_report
    )


def report_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest run status of each requested job."""
    return _build_requested_reports(
        spark, data_dir, tools.STATUS, reports.status_report
    )


def report_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recent runs for each requested job and history length."""
    return _build_requested_reports(
        spark, data_dir, tools.HISTORY, reports.history_report
    )


def report_failed_jobs(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report the failures in each requested lookback window, split into numbered chunks."""
    return _build_requested_reports(
        spark, data_dir, tools.FAILED_JOBS, partial(reports.failure_pieces, now=now)
    )


def report_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SLA compliance for each requested job and time limit."""
    return _build_requested_reports(spark, data_dir, tools.SLA, reports.sla_report)


def report_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tasks of each requested job."""
    return _build_requested_reports(spark, data_dir, tools.TASKS, reports.tasks_report)


def report_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trigger of each requested job."""
    return _build_requested_reports(
        spark, data_dir, tools.SCHEDULE, reports.schedule_report
    )


def report_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reads and writes of each requested job, split into numbered chunks."""
    return _build_requested_reports(
        spark, data_dir, tools.LINEAGE, reports.lineage_pieces
    )


def _build_requested_reports(
    spark: SparkSession, data_dir: str, tool: str, report: ReportBuilder
) -> DataFrame:
    sources = Sources.in_folder(spark, data_dir)
    return report(get_distinct_calls(sources.requests, tool), Facts(sources)).drop(
        "found"
    )
