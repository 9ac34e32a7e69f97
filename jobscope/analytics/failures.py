"""Job failure rates, failure reasons and time to recovery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    min_by,
    struct,
    trunc,
    try_divide,
    when,
)

from jobscope.analytics import views
from jobscope.functions.states import has_result, is_failure, is_success
from jobscope.functions.text import first_non_blank
from jobscope.functions.times import whole_seconds_between
from jobscope.operators.joins import lookup_join
from jobscope.operators.ordered import with_running_aggregates, with_row_number
from jobscope.storage import materialize


def compute_job_reliability(timeline: DataFrame) -> DataFrame:
    """Rank jobs by failure count. Many `flips` to or from failure indicate a flaky job; few indicate a broken one."""
    failed = col("failed")
    outcomes = views.outcomes(timeline).select(
        "job_id", "period_start_time", "run_id", is_failure().alias("failed")
    )
    with_previous = with_running_aggregates(
        outcomes,
        ["job_id"],
        ["period_start_time", "run_id", ~failed],
        latest={"had_failed": failed},
    )
    per_job = materialize(
        with_previous.groupBy("job_id").agg(
            count("*").alias("outcomes"),
            count_if(failed).alias("failures"),
            (count_if(failed) / count("*")).alias("failure_rate"),
            count_if(failed != col("had_failed")).alias("flips"),
            F.max(when(failed, col("period_start_time"))).alias("last_failure_at"),
        )
    )
    # Jobs with equal counts share a rank, so only the distinct counts need to be ranked.
    ranks = with_running_aggregates(
        per_job.groupBy("failures").count(),
        [],
        [desc("failures")],
        sums={"worse": col("count")},
    )
    return lookup_join(
        per_job,
        ranks.select("failures", (col("worse") + 1).alias("failure_rank")),
        ["failures"],
    )


def summarize_failure_reasons(timeline: DataFrame) -> DataFrame:
    """Count failures by week and termination code, with their share of the weekly total and the top failing job."""
    per_job = (
        views.outcomes(timeline.filter(is_failure()))
        .groupBy(
            trunc(col("period_start_time").cast("date"), "week").alias("week_start"),
            first_non_blank("termination_code", otherwise="UNKNOWN").alias("reason"),
            "job_id",
        )
        .count()
    )
    per_reason = per_job.groupBy("week_start", "reason").agg(
        F.sum("count").alias("failures"),
        count("*").alias("job_count"),
        min_by("job_id", struct(-col("count"), "job_id")).alias("top_job_id"),
    )
    per_week = per_job.groupBy("week_start").agg(F.sum("count").alias("week_failures"))
    share = (col("failures") / col("week_failures")).alias("share")
    return lookup_join(per_reason, per_week, ["week_start"]).select(
        "week_start", "reason", "failures", "job_count", share, "top_job_id"
    )


def find_failure_incidents(timeline: DataFrame) -> DataFrame:
    """Group each job's consecutive failures into incidents, with the time to recovery at the next success.

    Other result states, such as cancellations, neither extend nor end an incident.
    """
    start = col("period_start_time")
    order_cols = ["period_start_time", "run_id", "result_state"]
    outcomes = (
        timeline.filter(is_failure() | is_success())
        .select("job_id", *order_cols)
        .distinct()
    )
    # Gaps and islands: consecutive failures and the success that ends them share the same count of prior successes.
    incidents = (
        with_running_aggregates(
            outcomes,
            ["job_id"],
            order_cols,
            sums={"successes": is_success().cast("int")},
        )
        .groupBy("job_id", "successes")
        .agg(
            count_if(is_failure()).alias("failures"),
            F.min(when(is_failure(), start)).alias("first_failure_at"),
            F.max(when(is_failure(), start)).alias("last_failure_at"),
            F.max(when(is_success(), start)).alias("recovered_at"),
        )
        .filter("failures > 0")
    )
    return with_row_number(incidents, ["job_id"], ["successes"], "incident_no").select(
        "job_id",
        "incident_no",
        "failures",
        "first_failure_at",
        "last_failure_at",
        "recovered_at",
        whole_seconds_between(col("first_failure_at"), col("recovered_at")).alias(
            "recovery_seconds"
        ),
    )


def summarize_repair_outcomes(timeline: DataFrame) -> DataFrame:
    """Count each job's failed runs, how many were retried, and how many of those then succeeded."""
    start = col("period_start_time")
    failed_at = col("failed_at")
    runs = views.aggregate_runs(
        timeline.filter(has_result()),
        F.min(when(is_failure(), start)).alias("failed_at"),
        F.max(start).alias("last_result_at"),
        F.max(when(is_success(), start)).alias("succeeded_at"),
    )
    per_job = (
        runs.filter(failed_at.isNotNull())
        .groupBy("job_id")
        .agg(
            count("*").alias("failed_runs"),
            count_if(col("last_result_at") > failed_at).alias("retried_runs"),
            count_if(col("succeeded_at") > failed_at).alias("recovered_runs"),
        )
    )
    return per_job.withColumn(
        "recovery_rate", try_divide("recovered_runs", "retried_runs")
    )
