"""Test boundary conditions, tie-breaking and null handling in the analytics queries against hand-computed results."""

from datetime import date, timedelta

import pytest

from jobscope.analytics import (
    concurrency,
    durations,
    failures,
    governance,
    inventory,
    job_history,
    recovery,
    schedules,
    table_use,
    task_graphs,
)
from jobscope.answering.requests import get_latest_sla_limits
from tests.estate import TICK, event, period, task, make_tombstone, make_job_version
from tests.support import NOW, ago, rows, table


def time_hours_ago(hours_ago: float):
    return ago(hours=hours_ago)


@pytest.fixture
def jobs(spark):
    return lambda *records: table(spark, "jobs", list(records))


@pytest.fixture
def timeline(spark):
    return lambda *records: table(spark, "job_run_timeline", list(records))


@pytest.fixture
def tasks(spark):
    return lambda *records: table(spark, "job_tasks", list(records))


@pytest.fixture
def lineage(spark):
    return lambda *records: table(spark, "table_lineage", list(records))


def test_job_overview(jobs, timeline, tasks, lineage):
    result = inventory.build_job_overview(
        jobs(
            make_job_version("1", 1, name="z"),
            make_tombstone("1", 1, name="a", creator_user_name="", creator_id="7"),
            make_job_version("2", 1),
        ),
        timeline(
            period("1", 5, "FAILED", run_id="10"),
            period("1", 5, None, run_id="9"),
            period("gone", 1),
        ),
        tasks(
            task("1", "a"), task("1", "a", hours_ago=2), task("1", "b", delete_time=NOW)
        ),
        lineage(
            event("1", "s", ""),
            event("1", "s", "t"),
            event("1", "S", None),
            event("1", "x", "y", entity_type="job"),
        ),
    )
    assert rows(result) == [
        ("1", "a", True, "7", time_hours_ago(5), None, 1, 2, 1),
        ("2", None, False, "Unknown", None, None, 0, 0, 0),
    ]


def test_creator_scorecard(jobs, timeline):
    result = inventory.build_creator_scorecard(
        jobs(
            make_job_version("1", 1, creator_user_name="ana"),
            make_job_version("1", 1, creator_user_name="Bo"),
            make_tombstone("2", 1, creator_user_name="", run_as_user_name="ana"),
            make_job_version("3", 1, creator_id="idle"),
        ),
        timeline(
            *2 * [period("1", 1, "FAILED", 10)],
            period("1", 2, "TIMED_OUT", -5),
            period("1", 3),
            period("x", 1, "ERROR"),
        ),
    )
    assert rows(result) == [
        ("Unknown", 1, 1, 1, 1, 0, 1.0),
        ("ana", 2, 1, 2, 1, 10, 0.5),
        ("idle", 1, 0, 0, 0, 0, None),
    ]


def test_unknown_job_references(jobs, timeline, tasks, lineage):
    result = inventory.find_unknown_job_references(
        jobs(make_tombstone("1", 1)),
        timeline(period("1", 1), *2 * [period("01", 3)], period("01", 2)),
        tasks(task("2", "a")),
        lineage(
            event("2", "s", None),
            event(None, "s", None),
            event("3", "s", None, entity_type="NOTEBOOK"),
        ),
    )
    assert rows(result) == [("01", 3, 0, 0, time_hours_ago(2)), ("2", 0, 1, 1, None)]


def test_inactive_jobs(jobs, timeline):
    result = inventory.find_inactive_jobs(
        jobs(
            *[
                make_job_version(job_id, 721)
                for job_id in ("never", "ran at the cutoff", "ran before it", "deleted")
            ],
            make_job_version("never", 1, name="n", paused=True),
            make_job_version("never", 1, name="n", paused=False),
            make_job_version("made at the cutoff", 720),
            make_tombstone("deleted", 721),
        ),
        timeline(
            period("ran at the cutoff", 720),
            period("ran before it", 0, period_start_time=time_hours_ago(720) - TICK),
        ),
        NOW,
    )
    assert rows(result) == [
        ("never", "n", None, True, None),
        ("ran before it", None, None, None, time_hours_ago(720) - TICK),
    ]


def test_version_history(jobs):
    named_versions = [make_job_version("1", hours, name="a") for hours in (3, 3, 1)]
    jobs_df = jobs(
        *named_versions, make_job_version("1", 2, name="z"), make_tombstone("1", 2)
    )
    assert rows(
        job_history.build_version_history(jobs_df),
        "version_no",
        "valid_from",
        "valid_to",
        "is_deleted",
        "name",
    ) == [
        (1, time_hours_ago(3), time_hours_ago(2), False, "a"),
        (2, time_hours_ago(2), time_hours_ago(1), True, None),
        (3, time_hours_ago(1), None, False, "a"),
    ]


def test_setting_changes(jobs):
    periodic_trigger = {"periodic": {"interval": 10}}
    jobs_df = jobs(
        make_job_version("1", 4),
        make_job_version("1", 3, trigger={}),
        make_job_version("1", 2, name="", trigger={"periodic": {"interval": 9}}),
        make_job_version("1", 2, name="", trigger=periodic_trigger),
        make_tombstone("1", 1, name="", trigger=periodic_trigger),
    )
    assert rows(job_history.find_setting_changes(jobs_df)) == [
        ("1", time_hours_ago(2), "interval", None, "10"),
        ("1", time_hours_ago(2), "name", None, ""),
        ("1", time_hours_ago(1), "deleted", "false", "true"),
    ]


def test_as_of_join_of_runs_to_job_versions(jobs, timeline):
    result = job_history.join_runs_to_job_versions(
        timeline(
            period("1", 9),
            period("1", 7, run_id="9"),
            period("1", 8),
            period("1", 6),
            period("1", 3),
        ),
        jobs(
            make_job_version("1", 8, name="a"),
            make_job_version("1", 6, paused=True),
            make_job_version("1", 6, name="z"),
            make_tombstone("1", 4),
        ),
    )
    assert rows(result, "run_id", "version_time", "name", "job_state") == [
        ("3", time_hours_ago(4), None, "deleted"),
        ("6", time_hours_ago(6), None, "paused"),
        ("8", time_hours_ago(8), "a", "active"),
        ("9", None, None, "no_version"),
    ]


def test_change_failure_impact(jobs, timeline):
    result = job_history.compute_change_failure_impact(
        jobs(
            make_tombstone("1", 900),
            *2 * [make_job_version("1", 100)],
            make_job_version("1", 500),
            make_job_version("2", 100),
            make_tombstone("2", 50),
        ),
        timeline(
            period("1", 173, "FAILED"),
            period("1", 172, "SUCCEEDED"),
            *2 * [period("1", 100, "ERROR")],
            period("1", 29, "CANCELLED"),
            period("1", 30),
            period("1", 28, "FAILED"),
        ),
    )
    assert rows(result) == [
        ("1", time_hours_ago(500), 0, 0, 0, 0, None),
        ("1", time_hours_ago(100), 1, 0, 2, 1, 0.5),
    ]


def test_job_reliability(timeline):
    result = failures.compute_job_reliability(
        timeline(
            period("1", 3, "SUCCEEDED"),
            period("1", 2, "SKIPPED"),
            period("1", 2, "TIMEDOUT"),
            period("1", 1, ""),
            *2 * [period("2", 1, "ERROR")],
            period("3", 1, "failed"),
            period("4", 1),
        )
    )
    assert rows(result) == [
        ("1", 4, 1, 0.25, 2, time_hours_ago(2), 1),
        ("2", 1, 1, 1.0, 0, time_hours_ago(1), 1),
        ("3", 1, 0, 0.0, 0, None, 3),
    ]


def test_failure_reasons(timeline):
    result = failures.summarize_failure_reasons(
        timeline(
            period("9", 48, "FAILED"),
            *2 * [period("10", 1, "ERROR", termination_code="")],
            *[
                period("9", hours, "FAILED", termination_code="oom")
                for hours in (2, 3, 49)
            ],
            period("9", 1, "CANCELLED"),
        )
    )
    assert rows(result) == [
        (date(2024, 1, 22), "oom", 1, 1, 1.0, "9"),
        (date(2024, 1, 29), "UNKNOWN", 2, 2, 0.5, "10"),
        (date(2024, 1, 29), "oom", 2, 1, 0.5, "9"),
    ]


def test_failure_incidents(timeline):
    result = failures.find_failure_incidents(
        timeline(
            *2 * [period("1", 9, "FAILED")],
            period("1", 8, "CANCELLED"),
            period("1", 7, "ERROR"),
            period("1", 6, "SUCCEEDED", period_start_time=time_hours_ago(6) - TICK),
            period("1", 2, "SUCCEEDED"),
            period("1", 2, "TIMEDOUT"),
        )
    )
    assert rows(result) == [
        (
            "1",
            1,
            2,
            time_hours_ago(9),
            time_hours_ago(7),
            time_hours_ago(6) - TICK,
            10_799,
        ),
        ("1", 2, 1, time_hours_ago(2), time_hours_ago(2), None, None),
    ]


def test_repair_outcomes(timeline):
    attempts = {
        "mended": ["FAILED", "SUCCEEDED"],
        "again": ["ERROR", "FAILED"],
        "left": ["SUCCEEDED", "FAILED", None],
    }
    periods = [
        period("1", 9 - i, state, run_id=run_id)
        for run_id in attempts
        for i, state in enumerate(attempts[run_id])
    ]
    result = failures.summarize_repair_outcomes(
        timeline(*periods, period("2", 1, "FAILED"), period("2", 1, "SUCCEEDED"))
    )
    assert rows(result) == [("1", 3, 2, 1, 0.5), ("2", 1, 0, 0, None)]


def span(
    job_id: str, start_hours_ago: float, end_hours_ago: float | None, **columns
) -> dict:
    return period(
        job_id,
        start_hours_ago,
        period_end_time=(
            None if end_hours_ago is None else time_hours_ago(end_hours_ago)
        ),
        **columns,
    )


def test_overlapping_runs(timeline):
    result = concurrency.find_overlapping_runs(
        timeline(
            span("1", 9, 8),
            span("1", 5, 4, run_id="9"),
            span("1", 7, 6),
            span("1", 6, 5),
            span("1", 4, 3),
            span("1", 6.5, None),
            span("1", 6.25, 6.25),
            span("touching", 2, 1),
            span("touching", 1, 0),
        )
    )
    assert rows(result) == [("1", 4, 3, 2, time_hours_ago(7))]


def test_hourly_load(timeline):
    result = concurrency.compute_hourly_load(
        timeline(
            span("1", 3.5, 2),
            span("1", 3, 1, run_id="3.5"),
            period(
                "2", 1.5, period_end_time=time_hours_ago(1.5) + timedelta(seconds=0.5)
            ),
            span("3", 9, 10),
            span("3", 8, None),
        )
    )
    assert rows(result) == [
        (time_hours_ago(4), 1, 1800.0, 1),
        (time_hours_ago(3), 1, 3600.0, 1),
        (time_hours_ago(2), 2, 3600.5, 2),
    ]


def test_sla_attainment(spark, timeline):
    sla_limits = [("1", 5), ("1", 100), ("1", None), ("2", -1), ("3", 1), ("", 1)]
    requests = [
        {
            "request_id": request_id,
            "tool": "job_sla",
            "job_id": job_id,
            "expected_seconds": seconds,
        }
        for request_id, (job_id, seconds) in enumerate(sla_limits)
    ]
    result = durations.compute_sla_attainment(
        timeline(
            period("1", 3, "FAILED", 100),
            *2 * [period("1", 2, "", 101)],
            period("1", 1, None, 999),
            period("2", 1, ""),
        ),
        get_latest_sla_limits(table(spark, "requests", requests)),
    )
    assert rows(result) == [
        ("1", 100, 2, 1, 0.5, 1, time_hours_ago(2)),
        ("2", -1, 1, 1, 0.0, 1, time_hours_ago(1)),
        ("3", 1, 0, 0, None, None, None),
    ]


def test_duration_trend(timeline):
    run_durations = [
        (200, 10),
        (169, 30),
        (168, 30),
        (168, 30),
        (5, 31),
        (4, 90),
        (3, 0),
        (2, None),
    ]
    successful_runs = [
        period("1", hours, "SUCCEEDED", seconds) for hours, seconds in run_durations
    ]
    other_runs = period("1", 1, "FAILED", 9), period("2", 1, "SUCCEEDED", 1)
    result = durations.compute_duration_trend(
        timeline(*successful_runs, *other_runs), NOW
    )
    assert rows(result) == [("1", 2, 3, 20.0, 31.0, 1.55, 2)]


def test_unfinished_runs(timeline):
    result = durations.find_unfinished_runs(
        timeline(
            period("1", 9, "SUCCEEDED", 3600),
            period("1", 9),
            period("1", 5, "FAILED"),
            span("1", 3, 4, run_id="5"),
            span("1", 2, 1),
            span("2", 1, -1),
        ),
        NOW,
    )
    assert rows(result) == [
        ("1", "2", time_hours_ago(2), time_hours_ago(1), 3600, 3600, False),
        ("1", "5", time_hours_ago(5), time_hours_ago(3), 7200, 10_800, True),
        ("2", "1", time_hours_ago(1), time_hours_ago(-1), 7200, 0, None),
    ]


def test_table_usage(lineage):
    result = table_use.summarize_table_usage(
        lineage(
            *2 * [event("1", "t", "t", 48, created_by="ana")],
            event("2", "t", "", 0, entity_type="NOTEBOOK", created_by="bo"),
            event("3", "t", "T", 24, created_by=""),
        )
    )
    assert rows(result) == [
        ("T", 0, 1, 0, None, time_hours_ago(24).date()),
        ("t", 2, 1, 2, NOW.date(), time_hours_ago(48).date()),
    ]


def test_stale_inputs(lineage):
    result = table_use.find_stale_inputs(
        lineage(
            *[
                event("1", table_name, None, 10)
                for table_name in ("stale", "a week old", "never written")
            ],
            event(
                None,
                None,
                "stale",
                entity_type="QUERY",
                event_time=time_hours_ago(178) - TICK,
            ),
            event("2", None, "stale", 9),
            event("2", None, "a week old", 178),
            event("3", "own", "own", 10),
            event("2", None, "own", 500),
        )
    )
    assert rows(result) == [
        ("1", "stale", time_hours_ago(10), time_hours_ago(178) - TICK, 168)
    ]


def test_lineage_drift(lineage):
    lineage_df = lineage(
        event("1", "kept", "t", 337),
        event("1", "kept", "", 336),
        event("1", "t", None, 0),
        event("2", "t", "u"),
    )
    assert rows(table_use.detect_lineage_drift(lineage_df, NOW)) == [
        ("1", "read", "t", "added", NOW.date(), NOW.date()),
        ("1", "write", "t", "dropped", date(2024, 1, 16), date(2024, 1, 16)),
    ]


def test_job_dependencies(lineage):
    lineage_df = lineage(
        event("1", "a", "a"),
        event("1", "c", "B"),
        *2 * [event("2", "a", "c")],
        event("2", "B", ""),
    )
    assert rows(table_use.find_job_dependencies(lineage_df)) == [
        ("1", "2", 2, "B"),
        ("2", "1", 1, "c"),
    ]


def test_user_access_rollup(lineage):
    lineage_df = lineage(
        event(None, "c.s.t", "c.r.t", 0),
        event("1", "c.s.t", "a.b", 24, created_by=""),
        event("1", "", None, created_by="x"),
    )
    assert rows(table_use.build_user_access_rollup(lineage_df)) == [
        ("Unknown", "catalog", "(other)", None, 0, 1, 1),
        ("Unknown", "catalog", "c", None, 1, 1, 2),
        ("Unknown", "schema", "(other)", "(other)", 0, 1, 1),
        ("Unknown", "schema", "c", "r", 0, 1, 1),
        ("Unknown", "schema", "c", "s", 1, 0, 2),
        ("Unknown", "user", None, None, 1, 2, 2),
    ]


def test_identity_mismatches(jobs, lineage):
    accesses = [
        (10, "bo"),
        (9, "ana"),
        (8, "bo"),
        (6, "bo"),
        (5, "bo"),
        (4, ""),
        (4, None),
        (1, "bo"),
    ]
    run_as_users = [(9, "ana"), (5, "bo"), (5, None), (2, "")]
    result = governance.find_identity_mismatches(
        lineage(
            *[event("1", "t", None, hours, created_by=user) for hours, user in accesses]
        ),
        jobs(
            *[
                make_job_version("1", hours, run_as_user_name=user)
                for hours, user in run_as_users
            ]
        ),
    )
    assert rows(result) == [("1", "ana", "bo", time_hours_ago(8), time_hours_ago(6))]


def test_orphaned_tables(jobs, lineage):
    writers_by_table = {
        "orphan": ["gone", "paused"],
        "tended": ["gone", "active"],
        "unsure": ["unknown"],
        "unread": ["gone"],
    }
    result = governance.find_orphaned_tables(
        lineage(
            *[
                event(job_id, None, table_name, 400)
                for table_name in writers_by_table
                for job_id in writers_by_table[table_name]
            ],
            *[
                event(None, table_name, None, 337 if table_name == "unread" else 336)
                for table_name in writers_by_table
            ],
        ),
        jobs(
            make_job_version("gone", 1),
            make_tombstone("gone", 1, paused=True),
            make_job_version("paused", 1, paused=True),
            make_job_version("active", 1),
        ),
        NOW,
    )
    assert rows(result) == [("orphan", 1, 1, time_hours_ago(400), time_hours_ago(336))]


def test_write_conflicts(lineage):
    writes = [
        ("1", 60),
        ("1", 55),
        ("2", 45),
        ("2", 45),
        ("1", 34),
        ("2", 34),
        ("3", 1),
    ]
    lineage_df = lineage(
        *[
            event(job_id, None, "t", event_time=ago(minutes=minutes))
            for job_id, minutes in writes
        ]
    )
    assert rows(governance.find_write_conflicts(lineage_df)) == [
        ("t", "1", "2", 2, ago(minutes=34))
    ]


def test_overdue_periodic_jobs(jobs, timeline):
    def make_periodic_job(
        job_id: str, interval: int = 2, units: str = "HOURS", **columns
    ) -> dict:
        trigger = {"periodic": {"interval": interval, "units": units}}
        return make_job_version(
            job_id, 7, trigger_type="PERIODIC", trigger=trigger, **columns
        )

    result = schedules.find_overdue_periodic_jobs(
        jobs(
            *map(make_periodic_job, ["never ran", "just due", "nearly due", "paused"]),
            make_periodic_job("paused", paused=True),
            make_periodic_job("no interval", 0),
            make_periodic_job("odd unit", units="hours"),
        ),
        timeline(
            period("just due", 2),
            period("nearly due", 0, period_start_time=time_hours_ago(2) + TICK),
        ),
        NOW,
    )
    assert rows(result) == [
        ("just due", 7200, time_hours_ago(2), 1),
        ("never ran", 7200, time_hours_ago(7), 3),
    ]


def test_invalid_dependencies(tasks):
    tasks_df = tasks(
        task("1", "a", ["a", "b", "gone", None]),
        task("1", "a", ["B", "other", "other"]),
        task("1", "a", ["former"], hours_ago=2),
        task("1", "b"),
        task("1", "gone", ["gone"]),
        task("1", "gone", delete_time=NOW),
        task("2", "other", []),
    )
    assert rows(
        task_graphs.find_invalid_dependencies(tasks_df), "dependency", "fault"
    ) == [
        ("B", "unknown"),
        ("a", "self"),
        ("gone", "deleted"),
        ("other", "unknown"),
    ]


def test_duplicate_graphs(tasks):
    tasks_df = tasks(
        *[task("9", "a"), task("9", "b", ["a", "x"])],
        *[
            task("10", "a", []),
            task("10", "b", ["x", "a", "a", None]),
            task("10", "c", delete_time=NOW),
        ],
        *[task("11", "a"), task("11", "b", ["a"])],
        *[task("12", "a"), task("13", "a")],
    )
    assert rows(task_graphs.find_duplicate_graphs(tasks_df)) == [
        ("10", "10", 2, 2),
        ("9", "10", 2, 2),
    ]


def test_plan_reruns(jobs, timeline, lineage):
    edges = [
        ("a", "9"),
        ("9", "10"),
        ("10", "9"),
        ("10", "end"),
        ("a", "end"),
        ("a", "a"),
        ("fine", "a"),
    ]
    edges += [("a", "gone"), ("gone", "spared")]
    result = recovery.plan_reruns(
        jobs(
            *[
                make_job_version(job_id, 1)
                for job_id in "a 9 10 end fine gone spared alone old".split()
            ],
            make_tombstone("gone", 1),
        ),
        timeline(
            *[
                period(job_id, 24, "FAILED")
                for job_id in ("a", "end", "fine", "gone", "alone", "unknown")
            ],
            period("a", 1),
            period("fine", 1, "SUCCEEDED"),
            period("old", 0, "FAILED", period_start_time=time_hours_ago(24) - TICK),
        ),
        lineage(
            *[event(upstream, None, f"of {upstream}") for upstream, _ in edges],
            *[
                event(downstream, f"of {upstream}", "")
                for upstream, downstream in edges
            ],
        ),
        NOW,
    )
    assert rows(result) == [
        ("10", False, "10", 1),
        ("9", False, "10", 1),
        ("a", True, "a", 0),
        ("alone", True, "alone", 0),
        ("end", True, "end", 2),
    ]
