"""Backfill a streaming job from historical data, to build its table and state before it goes live."""

from pyspark.sql import DataFrame

from jobscope.incremental.loads import assign_load_number
from jobscope.sources import Sources, read_stream
from jobscope.storage import files
from jobscope.streaming.job import StreamingJob

_ARRIVAL_ORDER_COLUMNS = {
    "job_run_timeline": "period_start_time",
    "job_tasks": "change_time",
    "table_lineage": "event_time",
    "questions": "request_id",
}


def get_input_folder(job: StreamingJob, table: str) -> str:
    """Return the folder from which a backfilled job reads `table`. New files should land there as well."""
    return f"{job.folder}/inbox/{table}"


def catch_up(job: StreamingJob) -> None:
    """Resume the job from its checkpoint, process all new files in its input folders, and stop."""
    job.start(
        *[
            read_stream(job.spark, table, get_input_folder(job, table))
            for table in job.inputs
        ]
    ).awaitTermination()


def backfill(job: StreamingJob, sources: Sources, batches: int = 3) -> DataFrame:
    """Replay the job's full input tables in `batches` batches, oldest first, and return its output table.

    Historical data is ingested only once. A rerun resumes an interrupted backfill, or otherwise just
    processes new files in the input folders.
    """
    pending_batches = {
        table: _stage_batches(job, table, sources, batches) for table in job.inputs
    }
    while True:
        for table, batch_paths in pending_batches.items():
            if batch_paths:
                path = batch_paths.pop(0)
                files.move_path(
                    job.spark,
                    path,
                    f"{get_input_folder(job, table)}/history-{_parse_batch_number(path)}",
                )
        catch_up(job)
        if not any(pending_batches.values()):
            return job.read()


def _stage_batches(
    job: StreamingJob, table: str, sources: Sources, batches: int
) -> list[str]:
    """Stage a table as one partition per batch, unless already staged, and return the pending batch paths."""
    staging_dir = f"{job.folder}/staged/{table}"
    if not files.glob(job.spark, f"{staging_dir}/_SUCCESS"):
        df = sources.table(table)
        # Initialize the input folder with an empty file, so the job creates its table even if there is no history.
        df.limit(0).write.mode("append").parquet(get_input_folder(job, table))
        batched_df = df.withColumn(
            "load", assign_load_number(df, _ARRIVAL_ORDER_COLUMNS[table], batches)
        )
        batched_df.write.options(**files.SUCCESS_MARKER_OPTIONS).partitionBy(
            "load"
        ).mode("append").parquet(staging_dir)
    return sorted(
        files.glob(job.spark, f"{staging_dir}/load=*"), key=_parse_batch_number
    )


def _parse_batch_number(load: str) -> int:
    return int(load.rpartition("=")[2])
