"""Predict a run's failure probability from point-in-time features known when it started."""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    isnull,
    lit,
    ln,
    struct,
    when,
)

from jobscope.analytics import views
from jobscope.functions.states import has_result, is_failure
from jobscope.functions.times import timestamp_literal, whole_seconds_between
from jobscope.operators.ordered import with_running_aggregates
from jobscope.storage import save_step

# Pseudo-counts that smooth the failure odds of jobs with little or no history.
_PRIOR_FAILURES = 0.5
_PRIOR_NON_FAILURES = 6.0

_NUMERIC_FEATURES = (
    "failure_odds",
    "failed_last_time",
    "failure_recency",
    "edit_recency",
)


def predict_run_failure(
    timeline: DataFrame, jobs: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on finished runs that started before `cutoff` and score the later ones with a failure_probability."""
    is_before_cutoff = col("started_at") < timestamp_literal(cutoff)
    runs = save_step(build_run_features(timeline, jobs))
    train_df = runs.filter(is_before_cutoff)
    test_df = runs.filter(~is_before_cutoff)
    num_examples, num_failures = train_df.agg(count("*"), count_if("failed")).first()
    if 0 < num_failures < num_examples:
        stages = [
            FeatureHasher(
                inputCols=["trigger_type"], outputCol="trigger", numFeatures=64
            ),
            VectorAssembler(
                inputCols=[*_NUMERIC_FEATURES, "trigger"], outputCol="features"
            ),
            LogisticRegression(regParam=1e-3, maxIter=15),
        ]
        model = Pipeline(stages=stages).fit(
            train_df.withColumn("label", col("failed").cast("double"))
        )
        test_df = model.transform(test_df)
        probability = vector_to_array("probability")[1]
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = lit((num_failures + 1) / (num_examples + 2))
    return test_df.select(
        "job_id",
        "run_id",
        "started_at",
        "failed",
        F.round(probability, 6).alias("failure_probability"),
    )


def build_run_features(timeline: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each finished run with its `failed` label, first trigger_type and job history features.

    Starts, results and edits are unioned into one event sequence per job, and each start aggregates only strictly
    earlier events. This prevents leakage of future data, including the run's own result.
    """
    starts = views.aggregate_runs(
        timeline,
        bool_or(is_failure()).alias("failed"),
        F.min(struct("period_start_time", "trigger_type"))["trigger_type"].alias(
            "trigger_type"
        ),
    ).filter(isnotnull("failed"))
    known_at = greatest("period_start_time", "period_end_time")
    results = timeline.filter(has_result() & isnotnull("period_end_time")).select(
        "job_id", "run_id", known_at.alias("time"), is_failure().alias("was_failure")
    )
    events = (
        starts.withColumn("time", col("started_at"))
        .unionByName(results.distinct(), allowMissingColumns=True)
        .unionByName(
            jobs.select("job_id", col("change_time").alias("time")).distinct(),
            allowMissingColumns=True,
        )
    )
    time = col("time")
    was_failure = col("was_failure")
    is_start = isnotnull("started_at")
    events_with_history = with_running_aggregates(
        events,
        ["job_id"],
        [time, ~is_start, was_failure],
        sums={
            "failures": was_failure.cast("int"),
            "others": (~was_failure).cast("int"),
        },
        latest={
            "last_result": was_failure,
            "last_failure_at": when(was_failure, time),
            "last_edit_at": when(isnull("run_id"), time),
        },
    )
    return events_with_history.filter(is_start).select(
        *starts.columns,
        ln(
            (col("failures") + _PRIOR_FAILURES) / (col("others") + _PRIOR_NON_FAILURES)
        ).alias("failure_odds"),
        coalesce(col("last_result").cast("double"), lit(0.0)).alias("failed_last_time"),
        _recency_score("last_failure_at", timedelta(days=1)).alias("failure_recency"),
        _recency_score("last_edit_at", timedelta(days=2)).alias("edit_recency"),
    )


def _recency_score(event_time_col: str, decay_time: timedelta) -> Column:
    """Return a score that decays exponentially from 1 with the event's age, or 0 if there was no event."""
    age_seconds = whole_seconds_between(col(event_time_col), col("started_at"))
    return coalesce(exp(-age_seconds / decay_time.total_seconds()), lit(0.0))
