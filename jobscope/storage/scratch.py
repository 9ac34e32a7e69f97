"""Durable intermediate results that survive executor loss.

Everything is written under the shared folder set by `spark.checkpoint.dir`, or under the warehouse directory if
that is unset.
"""

import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from jobscope.session import is_local, set_conf_defaults
from jobscope.storage.files import remove_at_exit

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SETTINGS_LOCK = threading.Lock()

# Per-session count of active steps using `_SHUFFLE_CLEANUP_SETTINGS`. The last one to finish unsets them.
_SHUFFLE_CLEANUP_REF_COUNTS: Counter[SparkSession] = Counter()


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's checkpoint folder, which Spark creates with a random name under the shared folder."""
    sc = spark.sparkContext
    with _SETTINGS_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(get_shared_folder(spark))
            # The warehouse has no retention policy for scratch data, so clean up on exit.
            if not spark.conf.get(CHECKPOINT_DIR_KEY, None):
                remove_at_exit(spark, sc.getCheckpointDir())
    return sc.getCheckpointDir()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to one in the warehouse.

    Raises `RuntimeError` on a cluster if the fallback is a local path, which executors cannot share.
    """
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None):
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"{warehouse_dir.rstrip('/')}/jobscope-scratch"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into a reliable checkpoint, for a plan that reads them several times.

    Upstream shuffle files are cleaned up.
    """
    get_scratch_root(rows.sparkSession)
    # A DataFrame captures the shuffle cleanup setting when it is created.
    with _eager_shuffle_cleanup(rows.sparkSession):
        cleanup_enabled_df = rows.select("*")
    return cleanup_enabled_df.checkpoint()


def save_step(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table, so that the optimizer sees their actual size.

    A checkpoint from `materialize` inherits its plan's size estimate instead. In a loop that estimate multiplies
    with every join, until small tables are no longer broadcast and computing the estimate itself takes minutes.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "step")
    with _eager_shuffle_cleanup(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a step's shuffle files when it ends, instead of waiting for JVM garbage collection."""
    with _SETTINGS_LOCK:
        if has_ref := spark in _SHUFFLE_CLEANUP_REF_COUNTS or bool(
            set_conf_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS)
        ):
            _SHUFFLE_CLEANUP_REF_COUNTS[spark] += 1
    try:
        yield
    finally:
        if has_ref:
            _release_shuffle_cleanup(spark)


def _release_shuffle_cleanup(spark: SparkSession) -> None:
    with _SETTINGS_LOCK:
        _SHUFFLE_CLEANUP_REF_COUNTS[spark] -= 1
        if not _SHUFFLE_CLEANUP_REF_COUNTS[spark]:
            del _SHUFFLE_CLEANUP_REF_COUNTS[spark]
            for key in _SHUFFLE_CLEANUP_SETTINGS:
                spark.conf.unset(key)
