"""Run duration metrics: SLA attainment, trends, quantiles and unfinished runs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile_approx,
    try_subtract,
    when,
)

from jobscope.analytics import views
from jobscope.functions.states import duration_or_zero, has_result, is_success
from jobscope.functions.times import timestamp_literal, whole_seconds_between
from jobscope.operators.joins import lookup_join
from jobscope.operators.ordered import with_running_aggregates


def compute_sla_attainment(timeline: DataFrame, sla_limits: DataFrame) -> DataFrame:
    """Compute SLA attainment over the full history of each job in `sla_limits` (job_id, expected_seconds)."""
    limit = col("expected_seconds")
    is_breach = duration_or_zero() > limit
    per_job = (
        lookup_join(views.outcomes(timeline), sla_limits, ["job_id"], "inner")
        .groupBy("job_id")
        .agg(
            count("*").alias("outcomes"),
            count_if(is_breach).alias("breaches"),
            (count_if(~is_breach) / count("*")).alias("attainment"),
            F.max(when(is_breach, try_subtract(duration_or_zero(), limit))).alias(
                "worst_overrun_seconds"
            ),
            F.max(when(is_breach, col("period_start_time"))).alias("last_breach_at"),
        )
    )
    return sla_limits.join(per_job, "job_id", "left").fillna(
        0, ["outcomes", "breaches"]
    )


def compute_duration_trend(
    timeline: DataFrame, now: datetime, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compare each job's median successful run duration within `lookback` to the median before that period.

    The medians are exact. They are computed from a cumulative histogram of distinct durations, so a job's
    durations are never collected into a single partition.
    """
    periods = ("earlier", "recent")
    duration = col("run_duration_seconds")
    is_recent = col("period_start_time") >= timestamp_literal(now - lookback)
    histogram = (
        views.get_successes_with_valid_duration(timeline)
        .groupBy("job_id", duration)
        .agg(count_if(~is_recent).alias("earlier"), count_if(is_recent).alias("recent"))
    )
    totals = histogram.groupBy("job_id").agg(
        *[F.sum(period).alias(f"{period}_runs") for period in periods]
    )
    comparable = lookup_join(
        histogram,
        totals.filter("earlier_runs > 0 AND recent_runs > 0"),
        ["job_id"],
        "inner",
    )
    cumulative = with_running_aggregates(
        comparable,
        ["job_id"],
        [duration],
        sums={f"{period}_shorter": col(period) for period in periods},
    )

    def median(period: str) -> Column:
        shorter_count = col(f"{period}_shorter")
        midpoint = col(f"{period}_runs") / 2
        is_median_bin = (col(period) > 0) & midpoint.between(
            shorter_count, shorter_count + col(period)
        )
        return avg(when(is_median_bin, duration)).alias(f"{period}_median")

    runs_above_earlier_max = when(
        col("earlier_shorter") == col("earlier_runs"), col("recent")
    ).otherwise(0)
    return cumulative.groupBy("job_id", "earlier_runs", "recent_runs").agg(
        median("earlier"),
        median("recent"),
        (median("recent") / median("earlier")).alias("slowdown"),
        F.sum(runs_above_earlier_max).alias("record_runs"),
    )


def compute_duration_quantiles(timeline: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each job's p50, p95 and p99 duration using mergeable sketches of bounded size.

    Each estimate is an observed duration of that job, with a relative rank error of at most 1/`accuracy`.
    """
    duration = col("run_duration_seconds")
    quantiles = percentile_approx(duration, [0.5, 0.95, 0.99], accuracy)
    return (
        timeline.filter(has_result() & duration.isNotNull())
        .groupBy("job_id")
        .agg(
            count("*").alias("run_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p95", "p99"))
            ],
            F.max(duration).alias("max_seconds"),
        )
    )


def find_unfinished_runs(timeline: DataFrame, now: datetime) -> DataFrame:
    """Return runs whose last period has no result, with their elapsed time and the time since their last activity."""
    start = col("period_start_time")
    last_seen = col("last_seen_at")
    unfinished_runs = views.aggregate_runs(
        timeline,
        F.max(greatest(start, "period_end_time")).alias("last_seen_at"),
        F.max(start).eqNullSafe(F.max(when(has_result(), start))).alias("is_finished"),
    ).filter(~col("is_finished"))
    max_durations = (
        timeline.filter(is_success())
        .groupBy("job_id")
        .agg(F.max("run_duration_seconds").alias("longest_success"))
    )
    elapsed = whole_seconds_between(col("started_at"), last_seen)
    return lookup_join(unfinished_runs, max_durations, ["job_id"]).select(
        "job_id",
        "run_id",
        "started_at",
        last_seen,
        elapsed.alias("elapsed_seconds"),
        greatest(
            whole_seconds_between(last_seen, timestamp_literal(now)), lit(0)
        ).alias("silent_seconds"),
        (elapsed > col("longest_success")).alias("is_overlong"),
    )
