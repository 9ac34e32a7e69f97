"""Plans for the machine learning models. The most recent data is held out to evaluate predictions."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from jobscope.models import failure_risk, forecast, profiles, router, sla_limits
from jobscope.plans.defaults import SNAPSHOT_TIME, resolve_output_folder
from jobscope.sources import Sources

_WEEK = timedelta(weeks=1)


def learn_question_router(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    output: str | None = None
) -> DataFrame:
    """Train and save an intent classifier, and apply it to the questions from the last two weeks."""
    sources = Sources.in_folder(spark, data_dir)
    labels = sources.table("question_labels")
    return router.train_and_route(
        sources.questions, labels, now - 2 * _WEEK, resolve_output_folder(spark, output)
    )


def predict_run_failure(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Predict the failure risk of each run in the last week, as of its start time."""
    sources = Sources.in_folder(spark, data_dir)
    return failure_risk.predict_run_failure(sources.timeline, sources.jobs, now - _WEEK)


def learn_sla_limits(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Estimate a realistic SLA limit for each job."""
    return sla_limits.learn_sla_limits(
        Sources.in_folder(spark, data_dir).timeline, now - _WEEK
    )


def cluster_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group jobs into six clusters by run behaviour."""
    return profiles.cluster_jobs(Sources.in_folder(spark, data_dir).timeline)


def forecast_hourly_runs(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the forecast and actual number of run starts for each hour of the last week."""
    return forecast.forecast_hourly_runs(
        Sources.in_folder(spark, data_dir).timeline, now - _WEEK
    )
