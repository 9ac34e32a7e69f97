"""Audit checks that reconcile lineage events with the job change log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from jobscope.analytics import views
from jobscope.functions.states import is_tombstone
from jobscope.functions.times import timestamp_literal
from jobscope.operators.joins import lookup_join
from jobscope.operators.ordered import as_of_join, with_running_aggregates
from jobscope.operators.ranking import max_row_per_key


def find_identity_mismatches(lineage: DataFrame, jobs: DataFrame) -> DataFrame:
    """Find jobs that accessed tables as a user other than the run-as identity configured at the time."""
    identities = max_row_per_key(jobs, ["job_id", "change_time"], "run_as_user_name")
    events = (
        views.get_job_events(lineage)
        .filter("created_by != ''")
        .select("job_id", "created_by", "event_time")
    )
    return (
        as_of_join(events, identities, ["job_id"], at="event_time", since="change_time")
        .filter("run_as_user_name != '' AND run_as_user_name != created_by")
        .groupBy("job_id", "run_as_user_name", col("created_by").alias("acted_as"))
        .agg(
            F.min("event_time").alias("first_seen_at"),
            F.max("event_time").alias("last_seen_at"),
        )
    )


def find_orphaned_tables(
    lineage: DataFrame,
    jobs: DataFrame,
    now: datetime,
    lookback: timedelta = timedelta(days=14),
) -> DataFrame:
    """Find tables read within `lookback` even though every job that ever wrote to them is deleted or paused."""
    job_states = views.newest_job_version(
        jobs, is_tombstone().alias("is_deleted"), "paused"
    )
    grouped_writes = views.get_write_events(views.get_job_events(lineage)).groupBy(
        "table_name", "job_id"
    )
    unmaintained_tables = (
        lookup_join(
            grouped_writes.agg(F.max("event_time").alias("last_write_at")),
            job_states,
            ["job_id"],
        )
        .groupBy("table_name")
        .agg(
            count("*").alias("writing_jobs"),
            count_if("is_deleted").alias("deleted_jobs"),
            count_if(col("paused") & ~col("is_deleted")).alias("paused_jobs"),
            F.max("last_write_at").alias("last_write_at"),
        )
        .filter("deleted_jobs + paused_jobs = writing_jobs")
    )
    recent_reads = views.get_read_events(lineage).filter(
        col("event_time") >= timestamp_literal(now - lookback)
    )
    last_reads = recent_reads.groupBy("table_name").agg(
        F.max("event_time").alias("last_read_at")
    )
    return unmaintained_tables.drop("writing_jobs").join(last_reads, "table_name")


def find_write_conflicts(
    lineage: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Count consecutive writes to the same table by different jobs that are at most `max_gap` apart.

    These jobs may be overwriting each other's output. Each write is compared only with the previous write.
    """
    writes = (
        views.get_write_events(views.get_job_events(lineage))
        .select("table_name", "event_time", "job_id")
        .distinct()
    )
    order_cols = ["event_time", "job_id"]
    return (
        with_running_aggregates(
            writes, ["table_name"], order_cols, latest={"previous": struct(*order_cols)}
        )
        .filter(col("job_id") != col("previous.job_id"))
        .filter(col("event_time") <= col("previous.event_time") + max_gap)
        .groupBy(
            "table_name",
            col("previous.job_id").alias("first_job_id"),
            col("job_id").alias("second_job_id"),
        )
        .agg(
            count("*").alias("collisions"),
            F.max("event_time").alias("last_collision_at"),
        )
    )
