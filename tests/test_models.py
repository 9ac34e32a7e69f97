"""Test the models for holdout accuracy, data leakage and handling of minimal training data."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col

from jobscope.analytics import views
from jobscope.functions.times import timestamp_literal
from jobscope.models.failure_risk import predict_run_failure, build_run_features
from jobscope.models.forecast import forecast_hourly_runs
from jobscope.models.profiles import cluster_jobs
from jobscope.models.router import train_and_route
from jobscope.models.sla_limits import learn_sla_limits
from jobscope.sources import Sources
from tests.support import NOW, ago, rows, get_sample_folder, table

LAST_WEEK = ago(days=7)


@pytest.fixture(scope="module")
def sources(spark) -> Sources:
    return Sources.in_folder(spark, get_sample_folder("sf0.01"))


def filter_before(timeline, cutoff):
    return timeline.where(col("period_start_time") < timestamp_literal(cutoff))


def test_router_is_accurate_on_holdout_labels(sources, tmp_path):
    labels = sources.table("question_labels")
    routed = train_and_route(
        sources.questions, labels, ago(days=14), str(tmp_path / "router")
    )
    result = (
        routed.join(sources.questions, "request_id")
        .join(labels, "request_id", "left")
        .toPandas()
    )
    labelled = result.dropna(subset="tool")
    assert (labelled.predicted_tool == labelled.tool).mean() >= 0.9
    assert (
        result.confidence.between(0, 1).all()
        and not (result.asked_at < ago(days=14)).any()
    )
    assert (
        result.groupby(result.question.fillna("").str.lower())
        .confidence.nunique()
        .max()
        == 1
    )


@pytest.mark.parametrize(
    ("early_labels", "expected"),
    [([], "none"), ([{"request_id": 1, "tool": "job_sla"}], "job_sla")],
)
def test_router_does_not_train_on_holdout_labels(
    spark, tmp_path, early_labels, expected
):
    questions = table(
        spark,
        "questions",
        [
            {"request_id": 1, "question": "sla", "asked_at": LAST_WEEK},
            {"request_id": 2},
        ],
    )
    labels = table(
        spark,
        "question_labels",
        [*early_labels, {"request_id": 2, "tool": "job_status"}],
    )
    for _ in ("first run", "rerun"):
        routed = train_and_route(questions, labels, NOW, str(tmp_path / "router"))
        assert rows(routed, "predicted_tool") == [(expected,)]


def test_failure_risk_meets_auc_threshold_on_holdout_runs(sources):
    predictions = predict_run_failure(sources.timeline, sources.jobs, LAST_WEEK)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="failure_probability")
    assert (
        evaluator.evaluate(
            predictions.withColumn("label", col("failed").cast("double"))
        )
        >= 0.7
    )
    valid_predictions = predictions.where(
        "failure_probability BETWEEN 0 AND 1 AND started_at >= '2024-01-24'"
    )
    assert valid_predictions.count() == predictions.count()


def test_run_features_do_not_leak_future_data(spark):
    def make_failed_run(run_id, start, end):
        return {
            "job_id": "1",
            "run_id": run_id,
            "result_state": "FAILED",
            "period_start_time": start,
            "period_end_time": end,
        }

    periods = [
        make_failed_run("judged", NOW, ago(hours=5)),
        make_failed_run("ends as it starts", ago(hours=1), NOW),
        make_failed_run("never ends", ago(hours=2), None),
        make_failed_run("later", ago(hours=-1), ago(hours=-2)),
    ]
    jobs = table(spark, "jobs", [{"job_id": "1", "change_time": NOW}])
    features = {
        row.run_id: row
        for row in build_run_features(
            table(spark, "job_run_timeline", periods), jobs
        ).collect()
    }
    assert features["judged"][-3:] == (0, 0, 0)
    assert (
        min(features["later"][-3:]) > 0.9
        and features["later"].failure_odds > features["judged"].failure_odds
    )


def test_learned_sla_limits_cover_holdout_runs_and_beat_global_baseline(sources):
    limits = learn_sla_limits(sources.timeline, LAST_WEEK)
    samples = (
        views.get_successes_with_valid_duration(sources.timeline)
        .join(limits, "job_id")
        .toPandas()
    )
    is_holdout = samples.period_start_time >= LAST_WEEK
    holdout = samples[is_holdout]

    def pinball_loss(limit) -> float:
        residual = holdout.run_duration_seconds - limit
        return np.maximum(0.95 * residual, -0.05 * residual).mean()

    assert 0.9 <= (holdout.run_duration_seconds <= holdout.limit_seconds).mean() <= 0.98
    assert pinball_loss(holdout.limit_seconds) <= 0.5 * pinball_loss(
        samples[~is_holdout].run_duration_seconds.quantile(0.95)
    )
    assert rows(limits) == rows(
        learn_sla_limits(filter_before(sources.timeline, LAST_WEEK), LAST_WEEK)
    )


def test_job_clusters_explain_most_of_the_variance(sources):
    jobs = cluster_jobs(sources.timeline).toPandas()
    features = np.log1p(jobs[["outcomes", "mean_seconds"]]).assign(
        rate=jobs.failure_rate
    )
    features = (features - features.mean()) / features.std(ddof=0)
    within_cluster_squares = (
        features - features.groupby(jobs.profile).transform("mean")
    ) ** 2
    assert set(jobs.profile) == set(range(6))
    assert jobs.outcomes.sum() == views.outcomes(sources.timeline).count()
    assert (
        within_cluster_squares.to_numpy().sum() <= 0.45 * (features**2).to_numpy().sum()
    )


def test_forecast_beats_constant_baseline_without_leakage(sources):
    forecast = (
        forecast_hourly_runs(sources.timeline, LAST_WEEK)
        .orderBy("hour_start")
        .toPandas()
    )
    start_times = views.aggregate_runs(sources.timeline).toPandas().started_at
    baseline = (
        start_times.between(ago(days=14), LAST_WEEK, inclusive="left").sum() / 168
    )
    assert list(forecast.hour_start) == [
        ago(hours=hours) for hours in range(168, 0, -1)
    ]
    assert list(forecast.actual_runs) == [
        (start_times.dt.floor("h") == hour).sum() for hour in forecast.hour_start
    ]
    error = (forecast.forecast_runs - forecast.actual_runs).abs().sum()
    assert error <= 0.7 * (baseline - forecast.actual_runs).abs().sum()
    train_only_forecast = (
        forecast_hourly_runs(filter_before(sources.timeline, LAST_WEEK), LAST_WEEK)
        .orderBy("hour_start")
        .toPandas()
    )
    assert list(train_only_forecast.forecast_runs) == pytest.approx(
        list(forecast.forecast_runs)
    )


def test_old_outlier_run_does_not_lower_forecast(spark):
    start_times = [ago(days=7), ago(days=14), ago(days=5000)]
    timeline = table(
        spark,
        "job_run_timeline",
        [
            {"job_id": "1", "run_id": str(ts), "period_start_time": ts}
            for ts in start_times
        ],
    )
    assert rows(forecast_hourly_runs(timeline, NOW))[0] == (NOW, pytest.approx(1), 0)


def test_models_handle_single_run(spark):
    run = {
        "job_id": "1",
        "run_id": "1",
        "result_state": "SUCCEEDED",
        "run_duration_seconds": 9,
    }
    timeline = table(
        spark, "job_run_timeline", [{**run, "period_start_time": ago(hours=1)}]
    )
    assert rows(
        predict_run_failure(timeline, table(spark, "jobs", []), LAST_WEEK),
        "failure_probability",
    ) == [(0.5,)]
    assert rows(cluster_jobs(timeline)) == [("1", 1, 0.0, 9.0, 0)]
    assert 9 < learn_sla_limits(timeline, NOW).first().limit_seconds < 30
    assert rows(
        forecast_hourly_runs(timeline, LAST_WEEK), "forecast_runs", "actual_runs"
    ) == [
        *167 * [(0.0, 0)],
        (0.0, 1),
    ]
