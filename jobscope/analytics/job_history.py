"""Job version history and the impact of configuration changes on runs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from jobscope.analytics import views
from jobscope.functions.states import is_failure, is_tombstone
from jobscope.operators.joins import lookup_join
from jobscope.operators.ordered import as_of_join, with_running_aggregates
from jobscope.operators.ranking import max_row_per_key


def build_version_history(jobs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of job versions, numbered from 1, with validity intervals. Includes tombstones."""
    settings = ["name", "run_as_user_name", "trigger_type", "paused"]
    versions = max_row_per_key(
        jobs, ["job_id", "change_time"], is_tombstone().alias("is_deleted"), *settings
    )
    # Each change closes the previous version. A sentinel row with a null change_time emits the latest one.
    with_sentinels = versions.unionByName(
        jobs.select("job_id").distinct(), allowMissingColumns=True
    )
    with_previous = with_running_aggregates(
        with_sentinels,
        ["job_id"],
        [asc_nulls_last("change_time")],
        sums={"version_no": lit(1)},
        latest={"version": struct("change_time", "is_deleted", *settings)},
    )
    return with_previous.filter("version_no > 0").select(
        "job_id",
        "version_no",
        col("version.change_time").alias("valid_from"),
        col("change_time").alias("valid_to"),
        *[f"version.{column}" for column in ("is_deleted", *settings)],
    )


def find_setting_changes(jobs: DataFrame) -> DataFrame:
    """Return an audit trail with one row per version and setting that differs from the job's previous version."""
    versions = max_row_per_key(
        jobs,
        ["job_id", "change_time"],
        is_tombstone().alias("deleted"),
        "name",
        "run_as_user_name",
        "trigger_type",
        "paused",
        *views.cron_columns(),
        "trigger.periodic.interval",
        "trigger.periodic.units",
    )
    settings = versions.drop("job_id", "change_time").columns
    with_previous = with_running_aggregates(
        versions, ["job_id"], ["change_time"], latest={"previous": struct(*settings)}
    )
    comparisons = [
        struct(
            lit(setting).alias("setting"),
            col(f"previous.{setting}").cast("string").alias("old_value"),
            col(setting).cast("string").alias("new_value"),
        )
        for setting in settings
    ]
    return (
        with_previous.filter(col("previous").isNotNull())
        .select("job_id", "change_time", inline(array(*comparisons)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def join_runs_to_job_versions(timeline: DataFrame, jobs: DataFrame) -> DataFrame:
    """Join each run to its job's name, run-as identity and state as of the run's start time."""
    versions = max_row_per_key(
        jobs,
        ["job_id", "change_time"],
        is_tombstone().alias("is_deleted"),
        "paused",
        "name",
        "run_as_user_name",
    ).withColumnRenamed("change_time", "version_time")
    joined = as_of_join(
        views.aggregate_runs(timeline),
        versions,
        ["job_id"],
        at="started_at",
        since="version_time",
    )
    state = (
        when(col("version_time").isNull(), "no_version")
        .when(col("is_deleted"), "deleted")
        .when(col("paused"), "paused")
        .otherwise("active")
    )
    return joined.withColumn("job_state", state).drop("is_deleted", "paused")


def compute_change_failure_impact(
    jobs: DataFrame, timeline: DataFrame, window: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Count outcomes and failures in the `window` before and after each job update.

    The job's running totals are sampled at three points around each update. This avoids a many-to-many
    range join between outcomes and updates.
    """
    sample_points = (
        _get_job_updates(jobs)
        .withColumn("side", explode(lit([-1, 0, 1])))
        .withColumn("time", col("change_time") + lit(window) * col("side"))
    )
    outcomes = views.outcomes(timeline).select(
        "job_id", col("period_start_time").alias("time"), is_failure().alias("failed")
    )
    is_outcome = col("side").isNull()
    running_totals = with_running_aggregates(
        sample_points.unionByName(outcomes, allowMissingColumns=True),
        ["job_id"],
        ["time", is_outcome],
        sums={
            "outcomes": is_outcome.cast("int"),
            "failures": col("failed").cast("int"),
        },
    )

    def running_total_at(side: int, metric: str) -> Column:
        return F.max(when(col("side") == side, col(metric)))

    counts = [
        (running_total_at(end, metric) - running_total_at(end - 1, metric)).alias(
            f"{metric}_{period}"
        )
        for period, end in (("before", 0), ("after", 1))
        for metric in ("outcomes", "failures")
    ]
    rate_change = try_divide("failures_after", "outcomes_after") - try_divide(
        "failures_before", "outcomes_before"
    )
    per_update = (
        running_totals.filter(~is_outcome).groupBy("job_id", "change_time").agg(*counts)
    )
    return per_update.withColumn("rate_change", rate_change)


def _get_job_updates(jobs: DataFrame) -> DataFrame:
    """Return (job_id, change_time) for every change other than a creation or a deletion."""
    creation_times = jobs.groupBy("job_id").agg(
        F.min("change_time").alias("change_time")
    )
    changes = views.drop_tombstones(jobs).select("job_id", "change_time").distinct()
    return lookup_join(changes, creation_times, ["job_id", "change_time"], "anti")
