"""Current job state, maintained incrementally from changelog batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobscope.analytics import views
from jobscope.functions.states import is_tombstone
from jobscope.storage import KeyedTable

_SETTING_COLUMNS = (
    "name",
    "creator_user_name",
    "run_as_user_name",
    "trigger_type",
    "paused",
)


class CurrentJobsTable:
    """The latest version of each job. Tombstones are retained so a late-arriving version cannot restore a deleted job.

    A merge keeps the greater of two versions, so it is idempotent and batches can be applied in any
    order. To recover from an interruption, reapply the last batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["job_id"])

    def apply(self, batch: DataFrame) -> None:
        """Merge a batch of job changelog rows into the table."""
        versions = batch.select(
            "job_id",
            "change_time",
            is_tombstone().alias("is_deleted"),
            *_SETTING_COLUMNS
        )
        self._table.merge(
            versions,
            lambda df: views.newest_job_version(df, "is_deleted", *_SETTING_COLUMNS),
        )

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .filter(~col("is_deleted"))
            .select("job_id", *_SETTING_COLUMNS, "change_time")
        )
