"""Streaming jobs over the lineage events."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, size, when

from jobscope.analytics import views
from jobscope.functions.states import is_failure
from jobscope.operators.joins import lookup_join
from jobscope.operators.ordered import with_running_aggregates
from jobscope.storage import materialize
from jobscope.storage.dated_table import (
    DatePartitionedTable,
    collect_distinct_dates,
    shift_dates,
)
from jobscope.streaming.job import UpsertingJob

_RUN_KEYS = ["job_id", "run_id"]


class LineageEdges(UpsertingJob):
    """Track each job's lineage edges with their first date, last date and number of distinct days seen.

    State is one row per edge, holding its set of dates. Events are partially aggregated before the shuffle.
    """

    inputs = ("table_lineage",)
    keys = ("job_id", views.SOURCE_TABLE_COLUMN, views.TARGET_TABLE_COLUMN)

    def _changes(self, lineage_df: DataFrame) -> DataFrame:
        events_by_edge = views.get_job_events(lineage_df).groupBy(*self.keys)
        return events_by_edge.agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            size(collect_set("event_date")).cast("long").alias("days_seen"),
        )


class FailedRunWrites(UpsertingJob):
    """Track tables that a run wrote `within` a given interval of a failure, and so may have left partially written.

    Failures and writes go to a date-partitioned event log, so they match however late either arrives. Each
    micro-batch reads only the partitions in range of its own rows, filtered to the failed runs that it affects.
    A stream-stream join would instead hold all history as state and pair every write of a run with every
    failure. Duplicates in the log do not affect the result, so replaying a batch is idempotent.
    """

    inputs = ("job_run_timeline", "table_lineage")
    keys = (*_RUN_KEYS, "table_name")
    _output_mode = "append"
    _LOG_SCHEMA = (
        "job_id string, run_id string, table_name string, time timestamp_ntz, date date"
    )

    def __init__(
        self, spark: SparkSession, folder: str, within: timedelta = timedelta(hours=24)
    ):
        super().__init__(spark, folder)
        self._within = within
        self._log = DatePartitionedTable(
            spark, f"{folder}/events", self._LOG_SCHEMA, "date"
        )

    def _changes(self, timeline_df: DataFrame, lineage_df: DataFrame) -> DataFrame:
        failures_df = timeline_df.filter(is_failure()).select(
            *_RUN_KEYS, col("period_start_time").alias("time")
        )
        writes_df = views.get_write_events(views.get_job_events(lineage_df)).select(
            "job_id",
            views.event_run_id(),
            "table_name",
            col("event_time").alias("time"),
        )
        events_df = writes_df.filter(isnotnull("run_id")).unionByName(
            failures_df, allowMissingColumns=True
        )
        return events_df.withColumn("date", col("time").cast("date"))

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df.distinct())
        self._log.append(batch_df)
        days = math.ceil(self._within / timedelta(days=1))
        log_df = self._log.read(
            shift_dates(
                collect_distinct_dates(batch_df, col("date")), range(-days, days + 1)
            )
        )
        failed_runs_df = (
            log_df.filter("table_name IS NULL").select(*_RUN_KEYS).distinct()
        )
        affected_df = failed_runs_df.join(
            batch_df.select(*_RUN_KEYS).distinct(), _RUN_KEYS
        )
        self.table.merge(
            self._matches(lookup_join(log_df, affected_df, _RUN_KEYS, "semi")),
            self._summarise,
            batch_id,
        )

    def _matches(self, events_df: DataFrame) -> DataFrame:
        """Match each write to its run's earliest failure within the interval, scanning in descending time order."""
        time = col("time")
        is_write = isnotnull("table_name")
        # Sort each write at its interval's lower bound, so the failure just before it is the earliest in range.
        sort_time = when(is_write, time - self._within).otherwise(time)
        filled_df = with_running_aggregates(
            events_df,
            _RUN_KEYS,
            [sort_time.desc(), is_write],
            latest={"failed_at": when(~is_write, time)},
        )
        matched_df = filled_df.filter(
            is_write & (col("failed_at") <= time + self._within)
        )
        return matched_df.select(*self.keys, time.alias("last_write_at"), "failed_at")

    def _summarise(self, matches_df: DataFrame) -> DataFrame:
        return matches_df.groupBy(*self.keys).agg(
            F.max("last_write_at").alias("last_write_at"),
            F.min("failed_at").alias("failed_at"),
        )
