"""Analyze table usage and job relationships from lineage events."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    inline,
    isnull,
    lit,
    shiftright,
    split,
    struct,
    unix_date,
    when,
)

from jobscope.analytics import views
from jobscope.functions.text import blank_to_null, first_non_blank
from jobscope.functions.times import HOUR, floor_time, whole_seconds_between
from jobscope.operators.joins import block_join, lookup_join
from jobscope.operators.ordered import as_of_join
from jobscope.operators.similarity import find_similar_sets
from jobscope.storage import materialize

# Placeholder catalog and schema for table names that do not have three parts.
OTHER_SCOPE = "(other)"


def summarize_table_usage(lineage: DataFrame) -> DataFrame:
    """Return job and user counts and last access dates per table, to identify unused tables and competing writers."""
    roles = {
        "reading_jobs": (views.SOURCE_TABLE_COLUMN, views.event_job_id()),
        "writing_jobs": (views.TARGET_TABLE_COLUMN, views.event_job_id()),
        "reading_users": (views.SOURCE_TABLE_COLUMN, blank_to_null("created_by")),
    }
    role_structs = [
        struct(
            col(table_column).alias("table_name"),
            lit(role).alias("role"),
            actor.alias("who"),
        )
        for role, (table_column, actor) in roles.items()
    ]
    accesses = (
        lineage.select("event_date", inline(array(*role_structs)))
        .filter(col("table_name") != "")
        .groupBy("table_name", "role", "who")
        .agg(F.max("event_date").alias("last_date"))
    )

    def value_for_role(role: str, column: str) -> Column:
        return when(col("role") == role, col(column))

    return accesses.groupBy("table_name").agg(
        *[count(value_for_role(role, "who")).alias(role) for role in roles],
        F.max(value_for_role("reading_jobs", "last_date")).alias("last_read"),
        F.max(value_for_role("writing_jobs", "last_date")).alias("last_written"),
    )


def find_stale_inputs(
    lineage: DataFrame, max_age: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return (job, table) pairs whose latest read came more than `max_age` after the table's preceding write."""
    reads = views.get_read_events(views.get_job_events(lineage))
    last_reads = reads.groupBy("job_id", "table_name").agg(
        F.max("event_time").alias("last_read_at")
    )
    # A read between two writes at most `max_age` apart is fresh, so keep only each time bucket's first and last write.
    write_buckets = (
        views.get_write_events(lineage)
        .groupBy("table_name", floor_time(col("event_time"), max_age))
        .agg(
            array_distinct(array(F.min("event_time"), F.max("event_time"))).alias(
                "ends"
            )
        )
    )
    writes = write_buckets.select("table_name", explode("ends").alias("last_write_at"))
    matched = as_of_join(
        last_reads, writes, ["table_name"], at="last_read_at", since="last_write_at"
    )
    read_at = col("last_read_at")
    written_at = col("last_write_at")
    age_hours = floor(whole_seconds_between(written_at, read_at) / HOUR.total_seconds())
    return matched.filter(read_at > written_at + max_age).withColumn(
        "age_hours", age_hours
    )


def get_distinct_table_accesses(lineage: DataFrame) -> DataFrame:
    """Return the distinct (job_id, access, table_name) rows across all dates."""
    return (
        views.explode_table_accesses(views.get_job_events(lineage))
        .select("job_id", "access", "table_name")
        .distinct()
    )


def find_job_dependencies(lineage: DataFrame) -> DataFrame:
    """Return one row per pair of jobs where the upstream job writes a table that the downstream job reads."""
    accesses = materialize(get_distinct_table_accesses(lineage))

    def filter_by_access(access: str, job_alias: str) -> DataFrame:
        return accesses.filter(col("access") == access).select(
            "table_name", col("job_id").alias(job_alias)
        )

    return (
        block_join(
            filter_by_access(views.WRITE, "upstream_job_id"),
            filter_by_access(views.READ, "downstream_job_id"),
            "table_name",
        )
        .filter("upstream_job_id != downstream_job_id")
        .groupBy("upstream_job_id", "downstream_job_id")
        .agg(
            count("*").alias("shared_tables"), F.min("table_name").alias("first_table")
        )
    )


def find_similar_jobs(lineage: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return pairs of jobs that read and write nearly the same tables and may therefore be redundant."""
    items = (
        get_distinct_table_accesses(lineage)
        .select("job_id", concat_ws(" ", "access", "table_name"))
        .toDF("id", "item")
    )
    return find_similar_sets(items, threshold, min_size=2).toDF(
        "job_a", "job_b", "shared_items", "similarity"
    )


def detect_lineage_drift(
    lineage: DataFrame, now: datetime, recent_window: timedelta = timedelta(days=14)
) -> DataFrame:
    """Return table accesses added or dropped within `recent_window`, for jobs active both before and during it."""
    events = views.get_job_events(lineage)
    date_range_aggs = [
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    ]
    cutoff = lit((now - recent_window).date())
    drift = when(col("first_date") >= cutoff, "added").when(
        col("last_date") < cutoff, "dropped"
    )
    ongoing_jobs = (
        events.groupBy("job_id")
        .agg(*date_range_aggs)
        .filter(drift.isNull())
        .select("job_id")
    )
    changes = (
        views.explode_table_accesses(events)
        .groupBy("job_id", "access", "table_name")
        .agg(*date_range_aggs)
        .filter(drift.isNotNull())
    )
    return lookup_join(changes, ongoing_jobs, ["job_id"], "inner").select(
        "job_id",
        "access",
        "table_name",
        drift.alias("drift"),
        "first_date",
        "last_date",
    )


def build_user_access_rollup(lineage: DataFrame) -> DataFrame:
    """Count each user's tables read, tables written and active days at schema, catalog and user grain."""
    name_parts = split("table_name", r"\.")
    qualified_parts = when(array_size(name_parts) == 3, name_parts)
    namespace_columns = {
        "catalog_name": coalesce(qualified_parts[0], lit(OTHER_SCOPE)),
        "schema_name": coalesce(qualified_parts[1], lit(OTHER_SCOPE)),
    }
    group_keys = ["user_name", *namespace_columns]
    # Encode days as one bitmask per 64-day `span`, so counting distinct days does not need a row per day.
    accesses = views.explode_table_accesses(lineage).select(
        first_non_blank("created_by", otherwise=views.UNKNOWN_USER).alias("user_name"),
        "table_name",
        "access",
        shiftright(unix_date("event_date"), 6).alias("span"),
        expr("shiftleft(1L, unix_date(event_date) & 63)").alias("days"),
    )
    user_tables = accesses.groupBy("user_name", "table_name").agg(
        F.max("span").alias("span"),
        bool_or(col("access") == views.READ).cast("long").alias("tables_read"),
        bool_or(col("access") == views.WRITE).cast("long").alias("tables_written"),
    )
    count_aggs = [F.sum(c).alias(c) for c in ("tables_read", "tables_written")]
    day_mask_agg = bit_or("days").alias("days")
    day_masks = (
        accesses.withColumns(namespace_columns)
        .groupBy("span", *group_keys)
        .agg(day_mask_agg)
    )
    # Each table belongs to exactly one schema, so coarser grains can be rolled up from the schema totals.
    totals = (
        user_tables.withColumns(namespace_columns)
        .unionByName(day_masks, allowMissingColumns=True)
        .groupBy("span", *group_keys)
        .agg(*count_aggs, day_mask_agg)
        .groupingSets(
            [["span", *group_keys[:depth]] for depth in (3, 2, 1)], "span", *group_keys
        )
        .agg(*count_aggs, day_mask_agg)
        .groupBy(*group_keys)
        .agg(
            *count_aggs, coalesce(F.sum(bit_count("days")), lit(0)).alias("active_days")
        )
    )
    grain = (
        when(isnull("catalog_name"), "user")
        .when(isnull("schema_name"), "catalog")
        .otherwise("schema")
    )
    return totals.select("user_name", grain.alias("grain"), *totals.columns[1:])
