"""Default parameter values for the plans."""

from datetime import datetime

from pyspark.sql import SparkSession

from jobscope.storage import new_folder

# The input tables are a snapshot, and "now" is the snapshot time. A fixed default keeps results reproducible.
SNAPSHOT_TIME = datetime(2024, 1, 31)

SLA_SECONDS = 400


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or new_folder(spark, "output")
