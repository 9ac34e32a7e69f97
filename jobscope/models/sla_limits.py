"""Estimate SLA duration limits from each job's run history."""

from datetime import datetime
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    ln,
    sqrt,
    var_samp,
    zeroifnull,
)

from jobscope.analytics import views
from jobscope.functions.times import timestamp_literal
from jobscope.storage import save_step

# Weight of the prior (the mean variance across jobs), expressed as an equivalent number of runs.
_PRIOR_RUNS = 8

# Fallback variance of log durations, used when no job has at least two runs.
_DEFAULT_VARIANCE = 0.1


def learn_sla_limits(
    timeline: DataFrame, cutoff: datetime, coverage: float = 0.95
) -> DataFrame:
    """Estimate a duration limit per job that a `coverage` fraction of its future successful runs should meet.

    The limit is fitted on successful runs before `cutoff`. Most jobs run too rarely for an empirical percentile,
    so durations are modelled as log-normal. Each job uses its own mean, while its variance is shrunk towards the
    mean variance across jobs, more strongly the fewer runs it has.
    """
    log_seconds = ln("run_duration_seconds")
    samples = views.get_successes_with_valid_duration(
        timeline.filter(col("period_start_time") < timestamp_literal(cutoff))
    )
    job_stats = save_step(
        samples.groupBy("job_id").agg(
            count("*").alias("training_runs"),
            avg(log_seconds).alias("level"),
            var_samp(log_seconds).alias("variance"),
        )
    )
    prior_variance = job_stats.agg(
        coalesce(avg("variance"), lit(_DEFAULT_VARIANCE))
    ).scalar()
    num_runs = col("training_runs")
    variance = (
        zeroifnull("variance") * (num_runs - 1) + prior_variance * _PRIOR_RUNS
    ) / (num_runs - 1 + _PRIOR_RUNS)
    # The mean is itself an estimate, which widens the prediction interval for a future run.
    predictive_stddev = sqrt(variance * (1 + 1 / num_runs))
    limit = exp(col("level") + NormalDist().inv_cdf(coverage) * predictive_stddev)
    return job_stats.select(
        "job_id", num_runs, F.round(limit, 3).alias("limit_seconds")
    )
