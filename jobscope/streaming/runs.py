"""Streaming jobs over the run timeline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from jobscope.analytics import views
from jobscope.analytics.lookups import DEFAULT_LOOKBACK_HOURS
from jobscope.functions.states import has_result, is_failure, is_success
from jobscope.functions.times import HOUR, floor_time, time_sequence
from jobscope.operators.partitioning import deduplicate_rows
from jobscope.storage import KeyedTable
from jobscope.streaming.job import StreamingJob, UpsertingJob


class StatusBoard(UpsertingJob):
    """Track each job's latest result state, last success and last failure. Streaming state is one row per job."""

    inputs = ("job_run_timeline",)
    keys = ("job_id",)

    def _changes(self, timeline_df: DataFrame) -> DataFrame:
        start_time = col("period_start_time")
        latest_run = F.max(struct(start_time, "run_id", "result_state"))
        return timeline_df.groupBy("job_id").agg(
            *[
                latest_run[column].alias(column)
                for column in ("run_id", "result_state", "period_start_time")
            ],
            F.max(when(is_success(), start_time)).alias("last_success_at"),
            F.max(when(is_failure(), start_time)).alias("last_failure_at"),
        )


class RunAlerts(StreamingJob):
    """Append one alert per failure or SLA breach, in the micro-batch that first sees it.

    Job names are snapshotted once, at construction. Deduplication state is one key per alert.
    """

    inputs = ("job_run_timeline",)
    _SCHEMA = "job_id string, run_id string, period_start_time timestamp_ntz, kind string, job_label string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        jobs: DataFrame,
        max_duration: timedelta = HOUR,
    ):
        super().__init__(spark, folder)
        self._names = KeyedTable(spark, f"{folder}/job_names", ["job_id"]).upsert(
            views.get_current_names(jobs)
        )
        self._limit_seconds = int(max_duration.total_seconds())

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.folder}/table")

    def _writer(self, timeline_df: DataFrame) -> DataStreamWriter:
        is_sla_breach = has_result() & (
            col("run_duration_seconds") > self._limit_seconds
        )
        alert_kinds = array_compact(
            array(when(is_failure(), "failed"), when(is_sla_breach, "sla_breached"))
        )
        raw_alerts_df = timeline_df.select(
            "job_id", "run_id", "period_start_time", explode(alert_kinds).alias("kind")
        )
        alerts_df = views.with_job_label(deduplicate_rows(raw_alerts_df), self._names)
        return alerts_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )


class FailureWindows(UpsertingJob):
    """Count outcomes, failures and distinct failing jobs over sliding windows of `hours` that end on each hour.

    Deduplication state is one key per outcome, plus one per hour and one per window for each failing job.
    """

    inputs = ("job_run_timeline",)
    keys = ("window_end",)

    def __init__(
        self, spark: SparkSession, folder: str, hours: int = DEFAULT_LOOKBACK_HOURS
    ):
        super().__init__(spark, folder)
        self._hours = hours

    def _changes(self, timeline_df: DataFrame) -> DataFrame:
        first_window_end = (floor_time(col("period_start_time"), HOUR) + HOUR).alias(
            "first_end"
        )
        window_end = explode(time_sequence(col("first_end"), self._hours, HOUR)).alias(
            "window_end"
        )
        outcomes_df = (
            views.outcomes(timeline_df)
            .select(first_window_end, is_failure().alias("failed"))
            .select(window_end, "failed")
        )
        failing_hours_df = deduplicate_rows(
            timeline_df.filter(is_failure()).select(first_window_end, "job_id")
        )
        # Streaming does not support distinct aggregations, so add one deduplicated row per window and failing job.
        failing_jobs_df = failing_hours_df.select(window_end, "job_id").distinct()
        return (
            outcomes_df.unionByName(failing_jobs_df, allowMissingColumns=True)
            .groupBy("window_end")
            .agg(
                count("failed").alias("outcomes"),
                count_if("failed").alias("failures"),
                count("job_id").alias("failing_jobs"),
            )
        )
