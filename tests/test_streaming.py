"""Test that streaming jobs produce the same tables regardless of arrival order, batch boundaries and crashes."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from jobscope.plans.catalog import PLANS, get_sql_definition
from jobscope.sources import Sources, read_stream
from jobscope.streaming import backfill
from jobscope.streaming.backfill import catch_up, get_input_folder
from jobscope.streaming.lineage import FailedRunWrites, LineageEdges
from jobscope.streaming.questions import AnswerStream, ThreadSessions
from jobscope.streaming.runs import FailureWindows, RunAlerts, StatusBoard
from jobscope.streaming.tasks import CurrentTasks
from tests.awkward import generate_edge_case_records
from tests.support import (
    NOW,
    ago,
    make_arrow_table,
    assert_same_table,
    connect_duckdb,
    rows,
)

JOBS = {
    "stream_job_status": lambda sources, folder: StatusBoard(sources.spark, folder),
    "stream_run_alerts": lambda sources, folder: RunAlerts(
        sources.spark, folder, sources.jobs
    ),
    "stream_failure_windows": lambda sources, folder: FailureWindows(
        sources.spark, folder
    ),
    "stream_current_tasks": lambda sources, folder: CurrentTasks(sources.spark, folder),
    "stream_lineage_edges": lambda sources, folder: LineageEdges(sources.spark, folder),
    "stream_failed_run_writes": lambda sources, folder: FailedRunWrites(
        sources.spark, folder
    ),
    "stream_thread_sessions": lambda sources, folder: ThreadSessions(
        sources.spark, folder
    ),
    "answer_stream": lambda sources, folder: AnswerStream(
        sources, folder, clock=lambda: NOW
    ),
}


def write_input_file(job, source_name: str, records: list[dict]) -> None:
    folder = Path(get_input_folder(job, source_name))
    folder.mkdir(parents=True, exist_ok=True)
    # The file source ignores dot-prefixed names, so the stream never reads a partially written file.
    temp_path = folder / ".incoming"
    pq.write_table(make_arrow_table(source_name, records), temp_path)
    temp_path.rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def remove_checkpoint_commit(job, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a crash between writing its output and committing it."""
    for path in Path(job.folder, "checkpoint", "commits").glob(f"*{batch_id}*"):
        path.unlink()


@pytest.mark.parametrize("plan", JOBS)
def test_output_matches_sql_with_late_rows_and_batch_replay(
    spark, many_partitions, tmp_path, awkward_folder, plan
):
    sources = Sources.in_folder(spark, awkward_folder)
    records = generate_edge_case_records(seed=1)
    for source_records in records.values():
        random.Random(6).shuffle(source_records)
    if plan == "answer_stream":
        records["questions"].sort(key=lambda question: question["request_id"])

    job = JOBS[plan](sources, str(tmp_path))
    for batch_slice in (slice(None, 120), slice(120, None)):
        for source_name in job.inputs:
            write_input_file(job, source_name, records[source_name][batch_slice])
        catch_up(job)
    remove_checkpoint_commit(job, 1)
    restarted_job = JOBS[plan](sources, str(tmp_path))
    catch_up(restarted_job)
    assert_same_table(
        restarted_job.read().toArrow(),
        connect_duckdb(awkward_folder),
        get_sql_definition(PLANS[plan]),
    )


@pytest.mark.parametrize(
    ("plan", "expected_rows"),
    [("stream_run_alerts", 1), ("stream_failure_windows", 24)],
)
def test_hot_key_is_deduplicated_before_shuffle(
    spark, tmp_path, awkward_folder, plan, expected_rows
):
    job = JOBS[plan](Sources.in_folder(spark, awkward_folder), str(tmp_path))
    failed_run = {
        "job_id": "1",
        "run_id": "1",
        "period_start_time": NOW,
        "result_state": "FAILED",
    }
    write_input_file(job, "job_run_timeline", 30_000 * [failed_run])
    query = job.start(
        read_stream(
            spark, "job_run_timeline", get_input_folder(job, "job_run_timeline")
        )
    )
    query.awaitTermination()
    shuffled_duplicates = [
        operator.customMetrics.get("numDroppedDuplicateRows")
        for operator in query.recentProgress[0].stateOperators
    ]
    assert max(count for count in shuffled_duplicates if count is not None) < 10
    assert job.read().count() == expected_rows


def test_backfill_resumes_after_interruption_and_reruns_incrementally(
    spark, tmp_path, awkward_folder, monkeypatch
):
    def fail_after_one_batch(job):
        catch_up(job)
        raise OSError("stopped")

    job = ThreadSessions(spark, str(tmp_path))
    sources = Sources.in_folder(spark, awkward_folder)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(backfill, "catch_up", fail_after_one_batch)
        backfill.backfill(job, sources)
    backfilled_df = backfill.backfill(job, sources)
    assert_same_table(
        backfilled_df.toArrow(),
        connect_duckdb(awkward_folder),
        get_sql_definition(PLANS["stream_thread_sessions"]),
    )
    write_input_file(
        job, "questions", [{"request_id": 9000, "thread_id": "zz", "asked_at": NOW}]
    )
    assert rows(backfill.backfill(job, sources)) == [
        *rows(backfilled_df),
        ("zz", NOW, NOW, 1),
    ]


def test_answer_stream_refreshes_stale_metadata(spark, tmp_path, awkward_folder):
    jobs_folder = tmp_path / "jobs"
    clock_times = [NOW]
    jobs_folder.mkdir()
    pq.write_table(make_arrow_table("jobs", []), jobs_folder / "0.parquet")
    sources = Sources.in_folder(spark, awkward_folder, jobs=str(jobs_folder))
    job = AnswerStream(sources, str(tmp_path / "stream"), clock=lambda: clock_times[-1])
    pq.write_table(
        make_arrow_table("jobs", [{"job_id": "77", "change_time": NOW}]),
        jobs_folder / "1.parquet",
    )
    for minutes in (59, 60):
        clock_times.append(ago(minutes=-minutes))
        # The question is synthetic test data.
        write_input_file(
            job, "questions", [{"request_id": minutes, "question": "Who owns job 77?"}]
        )
        catch_up(job)
    assert rows(job.read(), "request_id", "status") == [(59, "not_found"), (60, "ok")]


def test_late_question_merges_two_sessions_in_running_stream(spark, tmp_path):
    job = ThreadSessions(spark, str(tmp_path))
    write_input_file(
        job,
        "questions",
        [
            {"request_id": 1, "asked_at": ago(minutes=60)},
            {"request_id": 2, "asked_at": NOW},
        ],
    )
    query = job.start(
        read_stream(spark, "questions", get_input_folder(job, "questions"), 1),
        processingTime="0 seconds",
    )
    try:
        query.processAllAvailable()
        assert job.read().count() == 2
        write_input_file(
            job,
            "questions",
            [{"request_id": 3, "thread_id": "default", "asked_at": ago(minutes=30)}],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.read()) == [("default", ago(minutes=60), NOW, 3)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
