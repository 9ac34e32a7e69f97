"""Streaming job that maintains the current tasks from the task change stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobscope.analytics import views
from jobscope.functions.states import is_tombstone
from jobscope.functions.text import format_dependencies
from jobscope.streaming.job import UpsertingJob


class CurrentTasks(UpsertingJob):
    """Track each task's latest version. Tombstones stay in state, so a late older version cannot undo a delete."""

    inputs = ("job_tasks",)
    keys = ("job_id", "task_key")

    def read(self) -> DataFrame:
        return super().read().drop("is_deleted")

    def _changes(self, tasks_df: DataFrame) -> DataFrame:
        return views.get_latest_task_versions(
            tasks_df,
            is_tombstone().alias("is_deleted"),
            format_dependencies().alias("depends_on"),
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id, delete_if=col("is_deleted"))
