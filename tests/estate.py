"""Helpers for building input rows by hand. All data is synthetic."""

from datetime import timedelta

from jobscope.sources import Sources
from tests.support import NOW, ago, make_sources, table

TICK = timedelta(microseconds=1)
NAMES = {"1": "nightly_load", "2": "export", "3": "audit"}


def make_job_version(job_id: str, hours_ago: float, **columns) -> dict:
    return {"job_id": job_id, "change_time": ago(hours=hours_ago), **columns}


def make_tombstone(job_id: str, hours_ago: float, **columns) -> dict:
    return make_job_version(job_id, hours_ago, delete_time=NOW, **columns)


def period(
    job_id: str,
    hours_ago: float,
    state: str | None = None,
    seconds: int | None = None,
    **columns,
) -> dict:
    return {
        "job_id": job_id,
        "run_id": str(hours_ago),
        "period_start_time": ago(hours=hours_ago),
        "result_state": state,
        "run_duration_seconds": seconds,
        **columns,
    }


def task(
    job_id: str,
    key: str,
    depends_on: list | None = None,
    hours_ago: float = 1,
    **columns,
) -> dict:
    return make_job_version(
        job_id, hours_ago, task_key=key, depends_on_keys=depends_on, **columns
    )


def event(
    job_id: str | None,
    source: str | None,
    target: str | None,
    hours_ago: float = 0,
    **columns,
) -> dict:
    return {
        "entity_type": "JOB",
        "entity_metadata": {"job_info": {"job_id": job_id}},
        "source_table_full_name": source,
        "target_table_full_name": target,
        "event_time": ago(hours=hours_ago),
        "event_date": ago(hours=hours_ago).date(),
        **columns,
    }


def make_sample_sources(spark, **overrides: list[dict]) -> Sources:
    """Build source tables for three jobs, where jobs 2 and 3 failed in the last 24 hours."""
    tables = {
        "jobs": [
            make_job_version(job_id, 0, name=name, creator_id=f"user{job_id}")
            for job_id, name in NAMES.items()
        ],
        "job_run_timeline": [
            period("1", 1, "SUCCEEDED", 100),
            period("1", 30, "FAILED", 20),
            period("2", 2, "FAILED", 700),
            period("2", 4, "FAILED", 1),
            period("3", 3, "ERROR", 1),
        ],
        "job_tasks": [task("1", "fetch")],
        "table_lineage": [event("1", "a.b.c", None)],
    }
    return make_sources(spark, **tables | overrides)


FAILURE_REPORT = (
    "Failed jobs in last 24 hours:\n\n"
    "  Job:    export\n  State:  FAILED\n  At:     2024-01-30 22:00:00\n  Reason: None\n\n"
    "  Job:    audit\n  State:  ERROR\n  At:     2024-01-30 21:00:00\n  Reason: None\n\n"
    "  Job:    export\n  State:  FAILED\n  At:     2024-01-30 20:00:00\n  Reason: None\n"
)
LINEAGE_REPORT = "Table lineage for job 1:\n\n  Source: a.b.c → Target: N/A | By: None | Date: 2024-01-31"


def make_questions_df(spark, *threads_and_texts: tuple[str | None, str | None]):
    records = [
        {"request_id": i, "thread_id": thread_id, "question": text}
        for i, (thread_id, text) in enumerate(threads_and_texts)
    ]
    return table(spark, "questions", records)


def concat_chunks(chunk_rows: list[tuple]) -> list[str]:
    """Concatenate sorted (key, piece_no, piece) rows into one text per key."""
    chunks_by_key = {}
    for *key, _, chunk in chunk_rows:
        chunks_by_key.setdefault(tuple(key), []).append(chunk)
    return ["\n".join(chunks) for chunks in chunks_by_key.values()]
