"""A table with one row per run, built incrementally from timeline periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct

from jobscope.analytics import views
from jobscope.storage import KeyedTable

_RUN_KEY_COLUMNS = ["job_id", "run_id"]
_PERIOD_KEY_COLUMNS = [*_RUN_KEY_COLUMNS, "period_start_time"]


class RunTable:
    """Stores each run's time range, period and result counts, and the outcome of its latest period.

    Deduplicated periods are stored alongside the runs because they are needed to distinguish duplicate periods
    from new ones. Each load merges its periods and then recomputes only the affected runs, so applying a load
    is idempotent, even after a failure between the two steps.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._periods = KeyedTable(spark, f"{base_path}/periods", _PERIOD_KEY_COLUMNS)
        self._runs = KeyedTable(spark, f"{base_path}/runs", _RUN_KEY_COLUMNS)

    def apply(self, timeline_df: DataFrame) -> None:
        """Merge timeline rows into the table, updating runs that receive a late-arriving period or a repair."""
        outcome = struct(
            "result_state", "termination_code", "run_duration_seconds"
        ).alias("ending")
        periods_df = self._periods.merge(
            timeline_df.select(*_PERIOD_KEY_COLUMNS, "period_end_time", outcome),
            _deduplicate_periods,
            by=_RUN_KEY_COLUMNS,
        )
        self._runs.upsert(_aggregate_runs(periods_df))

    def read(self) -> DataFrame:
        return self._runs.read()


def _deduplicate_periods(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*_PERIOD_KEY_COLUMNS).agg(
        *[F.max(column).alias(column) for column in ("period_end_time", "ending")]
    )


def _aggregate_runs(periods_df: DataFrame) -> DataFrame:
    runs_df = views.aggregate_runs(
        periods_df,
        F.max("period_end_time").alias("ended_at"),
        count("*").alias("periods"),
        count("ending.result_state").alias("results"),
        max_by("ending", "period_start_time").alias("ending"),
    )
    return runs_df.select("*", "ending.*").drop("ending")
