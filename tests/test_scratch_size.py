"""Test the disk usage and cleanup of intermediate shuffle files, using synthetic data."""

import time
from pathlib import Path

from pyspark.sql.functions import col, desc
from jobscope.operators.ranking import top_n_per_key
from jobscope.storage import materialize
from jobscope.storage.scratch import _SHUFFLE_CLEANUP_SETTINGS, _eager_shuffle_cleanup
from tests.support import rows, settings


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def list_retained_shuffle_files(spark, files_before: set[Path]) -> set[Path]:
    """Return remaining shuffle files not in `files_before`, waiting up to 10 seconds for Spark's async cleanup."""
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    return list_shuffle_files(spark) - files_before


def test_materialize_removes_upstream_shuffle_files(spark):
    files_before = list_shuffle_files(spark)
    shuffled_df = spark.range(1000).repartition(3, "id")
    materialized_df = materialize(shuffled_df)
    assert not list_retained_shuffle_files(spark, files_before)
    assert (
        rows(materialized_df)
        == rows(shuffled_df)
        == [(number,) for number in range(1000)]
    )


def test_shuffle_cleanup_stays_enabled_until_last_context_exits_unless_user_disables_it(
    spark,
):
    [config_key] = _SHUFFLE_CLEANUP_SETTINGS
    first_context = _eager_shuffle_cleanup(spark)
    first_context.__enter__()
    with _eager_shuffle_cleanup(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key, None) == "true"
    assert spark.conf.get(config_key, None) is None
    with settings(spark, {config_key: "false"}):
        materialize(spark.range(1))
        assert spark.conf.get(config_key, None) == "false"


def test_top_n_per_key_shuffles_discarded_rows_only_once(spark):
    columns = (
        "id % 500 AS job",
        "id",
        "1 + id % 2 AS n",
        "sha2(string(id), 512) AS text",
    )
    files_before = list_shuffle_files(spark)
    runs = spark.range(20_000, numPartitions=2).selectExpr(*columns)
    latest_runs = top_n_per_key(runs, ["job"], [desc("id")], col("n"), "rank")
    assert sorted(row.id for row in latest_runs.collect()) == [
        *range(19_001, 19_500, 2),
        *range(19_500, 20_000),
    ]
    assert (
        sum(path.stat().st_size for path in list_shuffle_files(spark) - files_before)
        < 1.5 * 20_000 * 128
    )
