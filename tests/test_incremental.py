"""Test that incrementally loaded tables reach the same state regardless of batching and arrival order."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from jobscope.analytics.durations import compute_duration_quantiles
from jobscope.incremental.current_jobs import CurrentJobsTable
from jobscope.incremental.daily import (
    ActiveJobSketches,
    DailyOutcomesTable,
    get_affected_dates,
)
from jobscope.incremental.loads import split_into_loads
from jobscope.incremental.run_table import RunTable
from jobscope.plans.catalog import PLANS, get_sql_definition
from jobscope.sources import Sources
from jobscope.storage import KeyedTable
from tests.awkward import generate_edge_case_records
from tests.support import (
    ago,
    assert_same_table,
    connect_duckdb,
    rows,
    get_sample_folder,
    table,
)


def assert_equals_plan(result, plan_name: str, folder: str) -> None:
    assert_same_table(
        result.toArrow(), connect_duckdb(folder), get_sql_definition(PLANS[plan_name])
    )


@pytest.mark.parametrize(
    ("kind", "source", "plan"),
    [
        (CurrentJobsTable, "jobs", "merge_current_jobs"),
        (RunTable, "job_run_timeline", "assemble_runs"),
    ],
)
def test_loads_are_order_independent_and_idempotent(
    spark, tmp_path, awkward_folder, kind, source, plan
):
    records = generate_edge_case_records(seed=1)[source]
    random.Random(2).shuffle(records)
    for load in (records[::2], records[1::2], records[::2]):
        kind(spark, str(tmp_path)).apply(table(spark, source, load))
    assert_equals_plan(kind(spark, str(tmp_path)).read(), plan, awkward_folder)


def test_partially_failed_load_can_be_retried(
    spark, tmp_path, awkward_folder, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def fail_on_runs(self, *args, **kwargs):
        if self.path.endswith("runs"):
            raise OSError("stopped")
        return original_upsert(self, *args, **kwargs)

    timeline = Sources.in_folder(spark, awkward_folder).timeline
    run_table = RunTable(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(KeyedTable, "upsert", fail_on_runs)
        run_table.apply(timeline)
    run_table.apply(timeline)
    assert_equals_plan(run_table.read(), "assemble_runs", awkward_folder)


def test_late_arriving_rows_rewrite_only_affected_date_partitions(
    spark, tmp_path, awkward_folder
):
    timeline = Sources.in_folder(spark, awkward_folder).timeline
    is_late = "date(period_start_time) = '2024-01-23' AND run_id < '2'"
    daily_table = DailyOutcomesTable(spark, str(tmp_path / "daily"))
    daily_table.refresh(timeline.filter(f"NOT ({is_late})"))
    files_before = set(tmp_path.rglob("*.parquet"))
    daily_table.refresh(timeline, [])
    daily_table.refresh(timeline, get_affected_dates(timeline.filter(is_late)))
    rewritten_partitions = {
        path.parent.name for path in files_before - set(tmp_path.rglob("*.parquet"))
    }
    assert (min(rewritten_partitions), max(rewritten_partitions)) == (
        "run_date=2024-01-23",
        "run_date=2024-01-29",
    )
    assert_equals_plan(daily_table.read(), "daily_job_outcomes", awkward_folder)


def test_active_jobs_are_estimated_from_small_sketches(spark, tmp_path):
    rng = random.Random(4)
    jobs_by_day = {
        ago(days=age): ["", *map(str, rng.sample(range(60_000), rng.choice([3, 4000])))]
        for age in range(0, 60, 2)
    }
    periods = [
        {"job_id": job, "run_id": "1", "period_start_time": day}
        for day, jobs in jobs_by_day.items()
        for job in jobs
    ]
    sketches = ActiveJobSketches(spark, str(tmp_path / "sketches"))
    sketches.refresh(table(spark, "job_run_timeline", periods))
    estimates = rows(sketches.estimates())
    assert [row[:2] for row in estimates] == sorted(
        (day.date(), len(jobs)) for day, jobs in jobs_by_day.items()
    )
    for run_date, _, *counts in estimates:
        for count, window_days in zip(counts, (1, 7, 28)):
            jobs_in_window = [
                jobs
                for day, jobs in jobs_by_day.items()
                if timedelta(0) <= run_date - day.date() < timedelta(days=window_days)
            ]
            assert count == pytest.approx(len(set().union(*jobs_in_window)), rel=0.05)
    assert max(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 64_000


def test_duration_quantiles_are_within_rank_error_tolerance(spark):
    timeline = Sources.in_folder(
        spark, get_sample_folder("sf0.1")
    ).timeline.repartition(16)
    durations = defaultdict(list)
    finished_runs = timeline.dropna(
        subset=["result_state", "run_duration_seconds"]
    ).select("job_id", "run_duration_seconds")
    for job_id, seconds in sorted(zip(*finished_runs.toArrow().to_pydict().values())):
        durations[job_id].append(seconds)
    result = rows(compute_duration_quantiles(timeline))
    assert [row[0] for row in result] == list(durations)
    for job_id, count, *estimates, max_duration in result:
        job_durations = durations[job_id]
        assert (count, max_duration) == (len(job_durations), job_durations[-1])
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99)):
            min_rank = bisect_left(job_durations, estimate) + 1
            max_rank = bisect_right(job_durations, estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_split_into_loads_returns_every_row_once_in_order(spark):
    loads = [
        [row.id for row in load.collect()]
        for load in split_into_loads(spark.range(900), "id", 3)
    ]
    assert [value for load in loads for value in load] == list(range(900))
    assert all(250 < len(load) < 350 for load in loads)
