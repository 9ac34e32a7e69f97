"""Daily timeline aggregates, partitioned by date so that late-arriving rows rewrite only the affected partitions."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from jobscope.analytics import views
from jobscope.functions.states import is_failure, is_success, non_negative_duration
from jobscope.storage.dated_table import (
    DatePartitionedTable,
    collect_distinct_dates,
    shift_dates,
)


def get_affected_dates(timeline: DataFrame) -> list[date]:
    """Return the distinct run dates in `timeline`, whose partitions need a refresh."""
    return collect_distinct_dates(timeline, _run_date())


class DailyOutcomesTable:
    """Outcome counts and run time per job and day, with a trailing 7-day failure rate."""

    _SCHEMA = (
        "job_id string, run_date date, outcomes long, successes long, failures long, "
        "run_seconds long, failure_rate_7d double"
    )
    _TRAILING_DAYS = 7

    def __init__(self, spark: SparkSession, path: str):
        self._table = DatePartitionedTable(spark, path, self._SCHEMA, "run_date")

    def refresh(
        self, timeline: DataFrame, dates: Collection[date] | None = None
    ) -> None:
        """Recompute all dates or, if `dates` is given, every date whose trailing window includes one of them."""
        if dates is not None:
            dates = shift_dates(dates, range(self._TRAILING_DAYS))
            timeline = _filter_by_dates(
                timeline, shift_dates(dates, range(0, -self._TRAILING_DAYS, -1))
            )
        daily_totals = (
            views.outcomes(timeline)
            .groupBy("job_id", _run_date())
            .agg(
                count("*").alias("outcomes"),
                count_if(is_success()).alias("successes"),
                count_if(is_failure()).alias("failures"),
                F.sum(non_negative_duration()).alias("run_seconds"),
            )
        )
        # After aggregation each job has at most one row per day, so even the busiest job's window partition is small.
        window_7d = (
            Window.partitionBy("job_id")
            .orderBy(unix_date("run_date"))
            .rangeBetween(1 - self._TRAILING_DAYS, 0)
        )
        with_rate = daily_totals.withColumn(
            "failure_rate_7d",
            F.sum("failures").over(window_7d) / F.sum("outcomes").over(window_7d),
        )
        self._table.replace_dates(
            with_rate
            if dates is None
            else with_rate.filter(col("run_date").isin(dates))
        )

    def read(self) -> DataFrame:
        return self._table.read()


class ActiveJobSketches:
    """Daily HyperLogLog sketches of active jobs, which can be merged to estimate distinct jobs over any date range."""

    _SCHEMA = "run_date date, timeline_rows long, sketch binary"

    # 2^14 registers: at most 16 KB a day, for a standard error of 0.8%.
    _LOG_REGISTERS = 14

    def __init__(self, spark: SparkSession, path: str):
        self._table = DatePartitionedTable(spark, path, self._SCHEMA, "run_date")

    def refresh(
        self, timeline: DataFrame, dates: Collection[date] | None = None
    ) -> None:
        """Recompute the sketches for `dates`, or for all dates if omitted."""
        filtered = timeline if dates is None else _filter_by_dates(timeline, dates)
        # Hash the IDs first because HLL sketches ignore empty strings.
        sketch = hll_sketch_agg(xxhash64("job_id"), self._LOG_REGISTERS)
        daily_sketches = filtered.groupBy(_run_date()).agg(
            count("*").alias("timeline_rows"), sketch.alias("sketch")
        )
        self._table.replace_dates(daily_sketches)

    def estimates(self, window_days: Collection[int] = (1, 7, 28)) -> DataFrame:
        """Return each active date's exact row count and approximate distinct job count for each trailing window."""
        age = col("age")
        return (
            self._table.read()
            .withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
            .groupBy(date_add("run_date", age).alias("run_date"))
            .agg(
                F.max(when(age == 0, col("timeline_rows"))).alias("timeline_rows"),
                *[
                    hll_sketch_estimate(
                        hll_union_agg(when(age < days, col("sketch")))
                    ).alias(f"jobs_{days}d")
                    for days in window_days
                ],
            )
            .filter(isnotnull("timeline_rows"))
        )


def _run_date() -> Column:
    return col("period_start_time").cast("date").alias("run_date")


def _filter_by_dates(timeline: DataFrame, dates: Collection[date]) -> DataFrame:
    if not dates:
        return timeline.filter(lit(False))
    # The range filter on the uncast column enables predicate pushdown and file skipping.
    start, end = [
        lit(day).cast("timestamp_ntz")
        for day in (min(dates), max(dates) + timedelta(days=1))
    ]
    return timeline.filter(
        col("period_start_time").between(start, end) & _run_date().isin(list(dates))
    )
