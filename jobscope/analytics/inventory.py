"""Job inventory, ownership and cleanup reports."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, lit, try_divide

from jobscope.analytics import views
from jobscope.functions.states import is_failure, is_tombstone, non_negative_duration
from jobscope.functions.times import timestamp_literal
from jobscope.operators.ranking import max_row_per_key


def build_job_overview(
    jobs: DataFrame, timeline: DataFrame, tasks: DataFrame, lineage: DataFrame
) -> DataFrame:
    """Return one inventory row per job. Each input is aggregated to one row per job before joining."""
    latest_versions = views.newest_job_version(
        jobs, is_tombstone().alias("is_deleted"), "name", *views.CREATOR_COLUMNS
    )
    latest_runs = max_row_per_key(
        timeline,
        ["job_id"],
        col("period_start_time").alias("last_start"),
        "run_id",
        col("result_state").alias("last_state"),
    )
    task_counts = (
        views.drop_tombstones(tasks)
        .groupBy("job_id")
        .agg(countDistinct("task_key").alias("task_count"))
    )
    table_counts = (
        views.explode_table_accesses(views.get_job_events(lineage))
        .select("job_id", "access", "table_name")
        .distinct()
        .groupBy("job_id")
        .agg(
            count_if(col("access") == views.READ).alias("tables_read"),
            count_if(col("access") == views.WRITE).alias("tables_written"),
        )
    )
    return (
        latest_versions.select(
            "job_id", "name", "is_deleted", views.job_creator_column()
        )
        .join(latest_runs.drop("run_id"), "job_id", "left")
        .join(task_counts, "job_id", "left")
        .join(table_counts, "job_id", "left")
        .fillna(0, ["task_count", "tables_read", "tables_written"])
    )


def build_creator_scorecard(jobs: DataFrame, timeline: DataFrame) -> DataFrame:
    """Aggregate jobs, failures and run time by creator. Jobs missing from `jobs` count under an unknown creator."""
    per_job = (
        views.outcomes(timeline)
        .groupBy("job_id")
        .agg(
            count("*").alias("outcomes"),
            count_if(is_failure()).alias("failures"),
            F.sum(non_negative_duration()).alias("run_seconds"),
        )
    )
    jobs_with_runs = (
        timeline.select("job_id").distinct().join(per_job, "job_id", "left")
    )
    return (
        views.newest_job_version(jobs, *views.CREATOR_COLUMNS)
        .join(jobs_with_runs, "job_id", "full")
        .fillna(0)
        .groupBy(views.job_creator_column())
        .agg(
            count("*").alias("job_count"),
            count_if(col("failures") > 0).alias("failing_jobs"),
            *[
                F.sum(metric).alias(metric)
                for metric in ("outcomes", "failures", "run_seconds")
            ],
        )
        .withColumn("failure_rate", try_divide("failures", "outcomes"))
    )


def find_unknown_job_references(
    jobs: DataFrame, timeline: DataFrame, tasks: DataFrame, lineage: DataFrame
) -> DataFrame:
    """Find job ids that are referenced by runs, tasks or lineage events but missing from `jobs`."""
    null_timestamp = lit(None).cast("timestamp_ntz")
    references = {
        "timeline_rows": timeline.select("job_id", "period_start_time"),
        "task_rows": tasks.select("job_id", null_timestamp),
        "lineage_rows": views.get_job_events(lineage).select("job_id", null_timestamp),
    }
    tagged = reduce(
        DataFrame.union,
        [df.withColumn("kind", lit(kind)) for kind, df in references.items()],
    )
    reference_counts = tagged.groupBy("job_id").agg(
        *[count_if(col("kind") == kind).alias(kind) for kind in references],
        F.max("period_start_time").alias("last_start"),
    )
    return reference_counts.join(jobs.select("job_id").distinct(), "job_id", "anti")


def find_inactive_jobs(
    jobs: DataFrame,
    timeline: DataFrame,
    now: datetime,
    idle_period: timedelta = timedelta(days=30),
) -> DataFrame:
    """Find cleanup candidates: non-deleted jobs that are older than `idle_period` and have not run within it."""
    cutoff = timestamp_literal(now - idle_period)
    creation_times = jobs.groupBy("job_id").agg(
        F.min("change_time").alias("created_at")
    )
    return (
        views.live_jobs(jobs, "name", "trigger_type", "paused")
        .join(creation_times.filter(col("created_at") < cutoff), "job_id")
        .join(views.get_latest_start_times(timeline), "job_id", "left")
        .filter(col("last_start").isNull() | (col("last_start") < cutoff))
        .select("job_id", "name", "trigger_type", "paused", "last_start")
    )
