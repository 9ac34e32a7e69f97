"""Cluster jobs into behaviour profiles by run count, duration and failure rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
)

from jobscope.analytics import views
from jobscope.functions.states import is_failure, non_negative_duration
from jobscope.storage import save_step


def cluster_jobs(
    timeline: DataFrame, num_profiles: int = 6, seed: int = 7
) -> DataFrame:
    """Return each job's outcome count, failure rate, mean duration and k-means cluster (`profile`).

    Counts and durations span orders of magnitude, so they are log-transformed. All three features are
    then scaled to unit variance.
    """
    job_stats = save_step(
        views.outcomes(timeline)
        .groupBy("job_id")
        .agg(
            count("*").alias("outcomes"),
            (count_if(is_failure()) / count("*")).alias("failure_rate"),
            avg(non_negative_duration()).alias("mean_seconds"),
        )
    )
    features = [log1p("outcomes"), col("failure_rate"), log1p("mean_seconds")]
    stddevs = job_stats.agg(*map(stddev_pop, features)).first()
    if not any(stddevs):
        return job_stats.withColumn("profile", lit(0))
    scaled_features = array(
        *[feature / stddev for feature, stddev in zip(features, stddevs) if stddev]
    )
    features_df = job_stats.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(k=num_profiles, seed=seed, tol=0.02, predictionCol="profile").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
