"""Forecast the number of run starts per hour for the coming week."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from jobscope.analytics import views
from jobscope.functions.times import (
    HOUR,
    floor_time,
    timestamp_literal,
    whole_seconds_between,
)
from jobscope.storage import save_step

_HOURS_PER_WEEK = 7 * 24


def forecast_hourly_runs(
    timeline: DataFrame, start: datetime, decay: float = 0.85
) -> DataFrame:
    """Return (hour_start, forecast_runs, actual_runs) for the 168 hours from `start`, truncated to the hour.

    Schedules have weekly seasonality, so each forecast is an exponentially weighted mean of the same hour in prior
    weeks, with the weight multiplied by `decay` for each week back. Hours before the first run and weeks with no
    runs are excluded as missing data. An hour of the week with no observations falls back to the overall mean.
    """
    origin = floor_time(timestamp_literal(start), HOUR)
    offset = col("offset")
    runs = zeroifnull("runs")
    hours_after_origin = (
        whole_seconds_between(origin, floor_time(col("started_at"), HOUR))
        / HOUR.total_seconds()
    )
    starts = views.aggregate_runs(timeline).select(
        hours_after_origin.cast("long").alias("offset")
    )
    hourly_counts = save_step(starts.groupBy("offset").agg(count("*").alias("runs")))
    history = hourly_counts.filter(offset < 0)
    history_hours, history_runs = history.agg(
        zeroifnull(-F.min(offset)), F.sum("runs")
    ).first()
    overall_mean = history_runs / history_hours if history_hours else 0.0

    week = floor(offset / _HOURS_PER_WEEK)
    observed_weeks = history.select((week * _HOURS_PER_WEEK).alias("offset")).distinct()
    observed_hours = observed_weeks.select(
        explode(sequence(offset, offset + _HOURS_PER_WEEK - 1)).alias("offset")
    )
    calendar = observed_hours.filter(offset >= -history_hours).union(
        timeline.sparkSession.range(_HOURS_PER_WEEK)
    )
    weight = when(offset < 0, F.pow(decay, -week))
    return (
        calendar.join(hourly_counts, "offset", "left")
        .groupBy(
            (origin + lit(HOUR) * pmod(offset, lit(_HOURS_PER_WEEK))).alias(
                "hour_start"
            )
        )
        .agg(
            coalesce(
                try_divide(F.sum(runs * weight), F.sum(weight)), lit(overall_mean)
            ).alias("forecast_runs"),
            F.max(when(offset >= 0, runs)).alias("actual_runs"),
        )
    )
