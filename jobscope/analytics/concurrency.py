"""Run concurrency metrics.

Uses a sweep line to avoid a self-join of runs. Each interval becomes a start and an end event, and the
number of active runs is the running total over the events in time order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
)

from jobscope.analytics import views
from jobscope.functions.times import (
    HOUR,
    exact_seconds_between,
    floor_time,
    time_sequence,
    whole_seconds_between,
)
from jobscope.operators.ordered import with_running_aggregates


def find_overlapping_runs(timeline: DataFrame) -> DataFrame:
    """Return jobs with overlapping runs and their peak concurrency. Back-to-back runs do not count as overlapping."""
    intervals = views.aggregate_runs(
        timeline, F.max("period_end_time").alias("ended_at")
    ).filter("ended_at > started_at")
    events = (
        intervals.select("job_id", _explode_interval_events("started_at", "ended_at"))
        .groupBy("job_id", "time")
        .agg(
            count_if(col("change") > 0).alias("starts"), F.sum("change").alias("change")
        )
    )
    running_totals = with_running_aggregates(
        events,
        ["job_id"],
        ["time"],
        sums={"were_active": col("change")},
        latest={"last_starts": col("starts")},
    )
    active_count = col("were_active") + col("change")
    # A run has no overlap if it was the only active run and ends at the first event after its start.
    ends_isolated_run = (
        (col("were_active") == 1)
        & (col("last_starts") == 1)
        & (col("change") < col("starts"))
    )
    per_job = running_totals.groupBy("job_id").agg(
        F.sum("starts").alias("run_count"),
        (F.sum("starts") - count_if(ends_isolated_run)).alias("overlap_count"),
        F.max(active_count).alias("peak_runs"),
        min_by("time", struct(-active_count, "time")).alias("peak_at"),
    )
    return per_job.filter("peak_runs > 1")


def compute_hourly_load(timeline: DataFrame) -> DataFrame:
    """Compute the active run count, total active time and peak concurrency for each clock hour.

    The peak uses a two-level aggregation: the maximum net increase within each ten-second slot is added to
    the runs active at the start of that slot. This bounds each window partition by the microseconds in a slot.
    """
    is_start = col("change") > 0
    change = col("change")
    events = (
        _build_active_intervals(timeline)
        .select("*", _explode_interval_events("start", "end"))
        .groupBy("hour_start", "time")
        .agg(
            F.sum(change).alias("change"),
            count_if(is_start & col("is_first")).alias("new_runs"),
            F.sum(
                when(is_start, exact_seconds_between(col("start"), col("end")))
            ).alias("seconds"),
        )
    )
    slots = (
        events.withColumn(
            "slot", floor(whole_seconds_between(col("hour_start"), col("time")) / 10)
        )
        .withColumn(
            "rise",
            F.sum(change).over(
                Window.partitionBy("hour_start", "slot").orderBy("time")
            ),
        )
        .groupBy("hour_start", "slot")
        .agg(
            F.max("rise").alias("rise"),
            *[
                F.sum(metric).alias(metric)
                for metric in ("change", "new_runs", "seconds")
            ]
        )
    )
    active_at_slot_start = (
        F.sum(change).over(Window.partitionBy("hour_start").orderBy("slot")) - change
    )
    return (
        slots.withColumn("peak", active_at_slot_start + col("rise"))
        .groupBy("hour_start")
        .agg(
            F.sum("new_runs").alias("active_runs"),
            F.sum("seconds").cast("double").alias("busy_seconds"),
            F.max("peak").alias("peak_runs"),
        )
    )


def _build_active_intervals(timeline: DataFrame) -> DataFrame:
    """Split each run's active time into disjoint intervals by clock hour; `is_first` flags one per run and hour."""
    start = col("period_start_time")
    end = col("period_end_time")
    hour = col("hour_start")
    hour_count = ceil(
        exact_seconds_between(col("first_hour"), end).cast("double")
        / HOUR.total_seconds()
    )
    run_hour_keys = ["job_id", "run_id", "hour_start"]
    hourly_intervals = (
        timeline.filter(end > start)
        .withColumn("first_hour", floor_time(start, HOUR))
        .withColumn(
            "hour_start", explode(time_sequence(col("first_hour"), hour_count, HOUR))
        )
        .groupBy(*run_hour_keys, greatest(start, hour).alias("start"))
        .agg(F.max(least(end, hour + HOUR)).alias("end"))
    )
    preceding_window = (
        Window.partitionBy(*run_hour_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_previous_end = F.max("end").over(preceding_window)
    return hourly_intervals.select(
        hour,
        greatest("start", max_previous_end).alias("start"),
        "end",
        max_previous_end.isNull().alias("is_first"),
    ).filter("start < end")


def _explode_interval_events(start_col: str, end_col: str) -> Column:
    """Explode each interval into two (time, change) rows: +1 at its start and -1 at its end."""
    return inline(
        array(
            struct(col(start_col).alias("time"), lit(1).alias("change")),
            struct(col(end_col).alias("time"), lit(-1).alias("change")),
        )
    )
