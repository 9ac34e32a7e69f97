"""Detect overdue, missed and upcoming runs of scheduled jobs."""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    coalesce,
    col,
    convert_timezone,
    explode,
    floor,
    greatest,
    hour,
    least,
    lit,
    shiftright,
    try_divide,
    when,
)

from jobscope.analytics import views
from jobscope.functions import cron
from jobscope.functions.text import translate
from jobscope.functions.times import (
    floor_time,
    timestamp_literal,
    time_sequence,
    whole_seconds_between,
)
from jobscope.operators.joins import lookup_join
from jobscope.operators.partitioning import repartition_evenly
from jobscope.storage import materialize

# Seconds per periodic trigger unit.
UNIT_SECONDS = {"HOURS": 3_600, "DAYS": 86_400, "WEEKS": 604_800}

# Every time zone's UTC offset is a multiple of 15 minutes.
_QUARTER_HOUR_MINUTES = 15
_QUARTER_HOUR = timedelta(minutes=_QUARTER_HOUR_MINUTES)


def find_overdue_periodic_jobs(
    jobs: DataFrame, timeline: DataFrame, now: datetime
) -> DataFrame:
    """Return active periodic jobs that have been neither run nor edited for at least one full interval."""
    interval = col("periodic_interval").cast("long") * translate(
        col("periodic_units"), UNIT_SECONDS
    )
    elapsed_seconds = whole_seconds_between(
        col("waiting_since"), timestamp_literal(now)
    )
    return (
        _get_active_jobs(jobs, "PERIODIC", views.periodic_columns())
        .filter(interval > 0)
        .join(views.get_latest_start_times(timeline), "job_id", "left")
        .select(
            "job_id",
            interval.alias("interval_seconds"),
            greatest("change_time", "last_start").alias("waiting_since"),
        )
        .withColumn(
            "missed_intervals", floor(try_divide(elapsed_seconds, "interval_seconds"))
        )
        .filter("missed_intervals >= 1")
    )


def find_missed_cron_runs(
    jobs: DataFrame,
    timeline: DataFrame,
    now: datetime,
    lookback: timedelta = timedelta(days=7),
    grace: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Count the scheduled and missed runs of each active cron job within the `lookback` window.

    A fire time is missed unless a period starts less than `grace` after it. Fire times before the job's last
    edit are ignored. Counts are null for jobs with an invalid cron expression or time zone.
    """
    if timedelta(days=1) % grace:
        raise ValueError(f"grace must divide a day evenly, got {grace}")
    schedules = get_cron_schedules(jobs)
    slot = col("slot")
    epsilon = timedelta(microseconds=1)
    slots = time_sequence(
        floor_time(col("first"), grace), math.ceil(_QUARTER_HOUR / grace) + 1, grace
    )
    slot_counts = (
        expand_to_quarter_hours(schedules, now - lookback, now)
        .withColumn("slot", explode(slots))
        .withColumns(
            {"first": greatest("first", slot), "until": least("until", slot + grace)}
        )
        .withColumn("due", _count_fire_times(col("first"), col("until")))
        .filter("due > 0")
        .join(
            _aggregate_starts_by_slot(timeline, now - lookback, now, grace),
            ["job_id", "slot"],
            "left",
        )
        # A slot's missed fire times form one range: after its last start, and at least `grace` before the
        # next slot's first start.
        .withColumn("first", greatest("first", col("last_in_slot") + epsilon))
        .withColumn("until", least("until", col("first_in_next") - grace + epsilon))
        .withColumn("missed", _count_fire_times(col("first"), col("until")))
    )
    job_counts = slot_counts.groupBy("job_id").agg(
        F.sum("due").alias("due_count"),
        F.sum("missed").alias("missed_count"),
        F.min(when(col("missed") > 0, _next_fire_time(col("first")))).alias(
            "first_missed"
        ),
    )
    default_count = when(col("is_readable"), 0)
    return schedules.join(job_counts, "job_id", "left").select(
        "job_id",
        "is_readable",
        *[
            coalesce(column, default_count).alias(column)
            for column in ("due_count", "missed_count")
        ],
        "first_missed",
    )


def find_upcoming_cron_runs(
    jobs: DataFrame, now: datetime, horizon: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return the next fire time (UTC) and fire count of each active cron job due within `horizon` of `now`."""
    quarters = expand_to_quarter_hours(get_cron_schedules(jobs), now, now + horizon)
    due = quarters.withColumn(
        "due", _count_fire_times(col("first"), col("until"))
    ).filter("due > 0")
    next_due = F.min(_next_fire_time(col("first")))
    return due.groupBy("job_id").agg(
        next_due.alias("next_due"), F.sum("due").alias("due_count")
    )


def get_cron_schedules(jobs: DataFrame) -> DataFrame:
    """Return (job_id, change_time, timezone, schedule, is_readable) for each active cron job."""
    active = _get_active_jobs(jobs, "CRON", views.cron_columns()).replace(
        cron.TIMEZONE_ALIASES, subset=["timezone"]
    )
    # Schedules are small but can explode into many fire times, so repartition to spread the work across tasks.
    parsed = repartition_evenly(active, "job_id").select(
        "job_id",
        "change_time",
        "timezone",
        cron.parse_cron(col("cron")).alias("schedule"),
    )
    is_valid = cron.is_valid_schedule(col("schedule")) & cron.is_valid_timezone(
        col("timezone")
    )
    return materialize(parsed.withColumn("is_readable", is_valid))


def expand_to_quarter_hours(
    schedules: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Expand `get_cron_schedules` output into one row per job and quarter hour in which it fires in [start, end).

    Each row has the job_id, the UTC start of the `quarter`, and its effective range, from `first` to `until`.
    Fire times are encoded as bitmasks of `minutes` within the quarter and `seconds` within each minute, so a
    schedule that fires every second costs no more than any other.

    Schedules are joined to a calendar of UTC instants, so a local time skipped by daylight saving time never
    fires and a repeated one fires twice.
    """
    schedule = col("schedule")
    local_time = col("local_time")
    quarter = col("quarter")
    valid_schedules = schedules.filter("is_readable")
    quarter_starts = time_sequence(
        floor_time(timestamp_literal(start), _QUARTER_HOUR),
        math.ceil((end - start) / _QUARTER_HOUR) + 1,
        _QUARTER_HOUR,
    )
    calendar = (
        valid_schedules.select("timezone")
        .distinct()
        .withColumn("quarter", explode(quarter_starts))
        .withColumn(
            "local_time", convert_timezone(lit("UTC"), col("timezone"), quarter)
        )
        .withColumn("hour", hour(local_time))
    )
    schedule_hours = valid_schedules.select(
        "job_id",
        "change_time",
        "timezone",
        _to_bitmask(schedule["minute"]).alias("minutes"),
        _to_bitmask(schedule["second"]).alias("seconds"),
        schedule.dropFields("minute", "second").alias("schedule"),
    ).withColumn("hour", explode(schedule["hour"]))
    return (
        lookup_join(schedule_hours, calendar, ["timezone", "hour"], "inner")
        .withColumn(
            "minutes",
            _shift_right(col("minutes"), F.minute(local_time)).bitwiseAND(
                (1 << _QUARTER_HOUR_MINUTES) - 1
            ),
        )
        .filter(
            (col("minutes") != 0) & cron.matches_date(schedule, local_time.cast("date"))
        )
        .select(
            "job_id",
            "quarter",
            greatest(quarter, "change_time", timestamp_literal(start)).alias("first"),
            least(quarter + _QUARTER_HOUR, timestamp_literal(end)).alias("until"),
            "minutes",
            "seconds",
        )
    )


def _to_bitmask(values: Column) -> Column:
    one = lit(1).cast("long")
    return aggregate(
        values,
        one - 1,
        lambda mask, value: mask.bitwiseOR(call_function("shiftleft", one, value)),
    )


def _shift_right(mask: Column, num_bits: Column) -> Column:
    return call_function("shiftright", mask, num_bits.cast("int"))


def _lowest_set_bit(mask: Column) -> Column:
    return bit_count(mask.bitwiseAND(-mask) - 1)


def _minute_and_second(time: Column) -> tuple[Column, Column]:
    """Return the (minute, second) offset of `time` from the row's `quarter`, rounded up to a whole second."""
    offset = whole_seconds_between(
        col("quarter"), time + timedelta(microseconds=999_999)
    )
    return floor(offset / 60), offset % 60


def _count_fire_times(start: Column, end: Column) -> Column:
    """Count the fire times of an `expand_to_quarter_hours` row in [start, end), which must lie within its quarter."""

    def count_remaining(time: Column) -> Column:
        minute, second = _minute_and_second(time)
        minute_mask = _shift_right(col("minutes"), minute)
        second_mask = col("seconds")
        current_minute_count = minute_mask.bitwiseAND(1) * bit_count(
            _shift_right(second_mask, second)
        )
        return current_minute_count + bit_count(shiftright(minute_mask, 1)) * bit_count(
            second_mask
        )

    return when(start < end, count_remaining(start) - count_remaining(end)).otherwise(0)


def _next_fire_time(time: Column) -> Column:
    """Return the first fire time of an `expand_to_quarter_hours` row at or after `time`, assuming one exists."""
    minute, second = _minute_and_second(time)
    minute_mask = _shift_right(col("minutes"), minute)
    second_mask = col("seconds")
    remaining_mask = _shift_right(second_mask, second) * minute_mask.bitwiseAND(1)
    later_minute_offset = 60 * (
        1 + _lowest_set_bit(shiftright(minute_mask, 1))
    ) + _lowest_set_bit(second_mask)
    offset = 60 * minute + when(
        remaining_mask != 0, second + _lowest_set_bit(remaining_mask)
    ).otherwise(later_minute_offset)
    return col("quarter") + lit(timedelta(seconds=1)) * offset


def _aggregate_starts_by_slot(
    timeline: DataFrame, start: datetime, end: datetime, grace: timedelta
) -> DataFrame:
    """For each job and slot of length `grace`, return the slot's last start time and the next slot's first.

    These two values determine whether a fire time in the slot was missed, which avoids joining fire times to runs.
    """
    period_start = col("period_start_time")
    return (
        timeline.filter(
            period_start.between(
                timestamp_literal(start), timestamp_literal(end + grace)
            )
        )
        .withColumn("slots_back", explode(lit([0, 1])))
        .groupBy(
            "job_id",
            (floor_time(period_start, grace) - lit(grace) * col("slots_back")).alias(
                "slot"
            ),
        )
        .agg(
            F.max(when(col("slots_back") == 0, period_start)).alias("last_in_slot"),
            F.min(when(col("slots_back") == 1, period_start)).alias("first_in_next"),
        )
    )


def _get_active_jobs(
    jobs: DataFrame, trigger_type: str, trigger_columns: list[Column]
) -> DataFrame:
    live_jobs = views.live_jobs(jobs, "trigger_type", "paused", *trigger_columns)
    return live_jobs.filter(
        (col("trigger_type") == trigger_type) & ~col("paused").eqNullSafe(True)
    )
