"""Test cron schedule evaluation against a minute-by-minute reference implementation in pure Python."""

import calendar
import re
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from jobscope.analytics.schedules import find_missed_cron_runs, find_upcoming_cron_runs
from jobscope.sources import Sources
from tests.support import (
    NOW,
    ago,
    connect_duckdb,
    sort_rows,
    rows,
    get_sample_folder,
    table,
)

CRON_FIELD_RANGES = [(0, 59), (0, 59), (0, 23), (1, 31), (1, 12), (1, 7), (1970, 2099)]
WEEKDAYS = "SUN MON TUE WED THU FRI SAT".split()


def expand_cron_field(field: str, min_value: int, max_value: int) -> set[int]:
    values = set()
    for item in re.sub(
        "|".join(WEEKDAYS), lambda day: str(WEEKDAYS.index(day[0]) + 1), field
    ).split(","):
        if item in "*?":
            values.update(range(min_value, max_value + 1))
        elif "/" in item:
            start, step = item.replace("*", str(min_value)).split("/")
            values.update(range(int(start), max_value + 1, int(step)))
        elif item != "L":
            values.update(range(int(item.split("-")[0]), int(item.split("-")[-1]) + 1))
    return values


def expected_counts(
    cron: str,
    zone: str,
    change_time: datetime,
    start_times: list[datetime],
    now: datetime,
) -> tuple:
    fields = [*cron.split(" "), "*"]
    seconds, minutes, hours, days, months, weekdays, years = [
        expand_cron_field(f, *bounds) for f, bounds in zip(fields, CRON_FIELD_RANGES)
    ]
    due = []
    for minutes_ago in range(1, 7 * 24 * 60 + 1):
        minute_start = now - timedelta(minutes=minutes_ago)
        local = minute_start.replace(tzinfo=UTC).astimezone(ZoneInfo(zone))
        if (
            local.minute in minutes
            and local.hour in hours
            and local.month in months
            and local.year in years
        ):
            day_matches = local.day in (
                days or [calendar.monthrange(local.year, local.month)[1]]
            )
            if day_matches and local.isoweekday() % 7 + 1 in weekdays:
                due += [
                    time
                    for second in seconds
                    if (time := minute_start + timedelta(seconds=second)) >= change_time
                ]
    missed = [
        time
        for time in due
        if not any(
            time <= start < time + timedelta(minutes=10) for start in start_times
        )
    ]
    return True, len(due), len(missed), min(missed, default=None)


def make_cron_job(job_id, cron, zone, change_time=datetime(2020, 1, 1), **more) -> dict:
    trigger = {"schedule": {"quartz_cron_expression": cron, "timezone_id": zone}}
    return {
        "job_id": str(job_id),
        "change_time": change_time,
        "trigger_type": "CRON",
        "trigger": trigger,
        **more,
    }


def assert_cron_counts(spark, schedules, start_times, now):
    jobs = table(
        spark,
        "jobs",
        [make_cron_job(i, *schedule) for i, schedule in enumerate(schedules)],
    )
    periods = [
        {"job_id": str(i), "run_id": "1", "period_start_time": ts}
        for i in range(len(schedules))
        for ts in start_times
    ]
    result = find_missed_cron_runs(jobs, table(spark, "job_run_timeline", periods), now)
    assert rows(result) == sort_rows(
        (str(i), *expected_counts(*schedule, start_times, now))
        for i, schedule in enumerate(schedules)
    )


def test_due_and_missed_times(spark):
    crons = [
        "0 0 12 * * ?",
        "30 5,55 */5 ? * MON-FRI",
        "10/20 0-3 12 25-29 1 2,THU *",
        "0 0 0 L * ?",
        "0 0 12 * * SUN/3 2023",
    ]
    zones = [
        "UTC",
        "Asia/Kathmandu",
        "Pacific/Kiritimati",
        "America/Los_Angeles",
        "ROC",
    ]
    schedules = [(cron, zone, ago(days=400)) for cron in crons for zone in zones]
    schedules += [
        ("* * 12 * * ?", "UTC", ago(hours=36, seconds=-1.5)),
        ("0 0 12 * * ? */2", "UTC", ago(hours=36)),
    ]
    start_times = [
        ago(hours=12),
        ago(hours=36, minutes=-10),
        ago(hours=60, minutes=-10, microseconds=1),
        ago(hours=84, seconds=1),
    ]
    assert_cron_counts(spark, schedules, start_times, NOW)


def test_daylight_saving_skips_and_repeats_local_times(spark):
    schedules = [
        ("0 30 1,2 * * ?", zone, datetime(2020, 1, 1))
        for zone in ("America/New_York", "America/St_Johns")
    ]
    for now in (datetime(2024, 3, 12, 7, 7), datetime(2024, 11, 5)):
        assert_cron_counts(spark, schedules, [], now)


def test_unparseable_schedules_have_null_counts(spark):
    crons = [
        None,
        "",
        "0 0 * * *",
        "0 0 0 * * ? * *",
        "0  0 0 * * ?",
        "0 0 0 * * ? ",
        "0 0 0 * * 1\n",
        "60 0 0 * * ?",
    ]
    crons += [
        "0 0 5-2 * * ?",
        "0 0/0 0 * * ?",
        "0 0 0 0 * ?",
        "0 0 0 * JAN ?",
        "0 0 0 ? * mon",
        "0 0 0 ? * 6#3",
        "0 0 L * * ?",
    ]
    crons += [
        "0 1,,2 0 * * ?",
        "0 1-5/2 0 * * ?",
        "0 *,1 0 * * ?",
        "0 -1 0 * * ?",
        "0 99999999999 0 * * ?",
        "0 0 MON * * ?",
    ]
    schedules = [(cron, "UTC") for cron in crons]
    schedules += [
        ("0 0 0 * * ?", zone)
        for zone in (
            None,
            "",
            "PST",
            "+01:00",
            "GMT+1",
            "europe/berlin",
            "Mars/Olympus",
        )
    ]
    jobs = table(
        spark,
        "jobs",
        [make_cron_job(i, *schedule) for i, schedule in enumerate(schedules)],
    )
    result = find_missed_cron_runs(jobs, table(spark, "job_run_timeline", []), NOW)
    assert rows(result) == sort_rows(
        (str(i), False, None, None, None) for i in range(len(schedules))
    )


def test_only_active_cron_jobs_are_checked(spark):
    variants = {
        "active": {},
        "paused": {"paused": True},
        "deleted": {"delete_time": NOW},
        "manual": {"trigger_type": ""},
    }
    jobs = table(
        spark,
        "jobs",
        [
            make_cron_job(name, "0 0 0 * * ?", "UTC", NOW, **overrides)
            for name, overrides in variants.items()
        ],
    )
    assert rows(
        find_missed_cron_runs(jobs, table(spark, "job_run_timeline", []), NOW)
    ) == [("active", True, 0, 0, None)]


def test_upcoming_runs(spark):
    schedules = [
        ("month end", "0 0 18 L * ?", "Asia/Tokyo"),
        ("weekdays", "0 30 0 ? * MON-FRI", "Europe/Berlin"),
    ]
    jobs = table(
        spark,
        "jobs",
        [
            make_cron_job(*schedule)
            for schedule in [*schedules, ("summer", "0 0 0 * 7 ?", "UTC")]
        ],
    )
    assert rows(find_upcoming_cron_runs(jobs, NOW)) == [
        ("month end", datetime(2024, 1, 31, 9), 1),
        ("weekdays", datetime(2024, 1, 31, 23, 30), 5),
    ]


def test_per_second_schedules_are_counted_without_row_explosion(spark):
    jobs = table(
        spark,
        "jobs",
        [make_cron_job(job_id, "* * * * * ?", "UTC") for job_id in range(1000)],
    )
    start = ago(days=7, seconds=-90.5)
    timeline = table(
        spark,
        "job_run_timeline",
        [{"job_id": str(n), "period_start_time": start} for n in range(1000)],
    )
    seconds_per_week = 7 * 24 * 3600
    counts = rows(
        find_missed_cron_runs(jobs, timeline, NOW),
        "due_count",
        "missed_count",
        "first_missed",
    )
    assert counts == 1000 * [
        (seconds_per_week, seconds_per_week - 91, ago(days=7, seconds=-91))
    ]
    assert rows(
        find_upcoming_cron_runs(jobs, start), "next_due", "due_count"
    ) == 1000 * [(ago(days=7, seconds=-91), seconds_per_week)]


def test_sample_schedules_match_reference(spark):
    folder = get_sample_folder("sf0.01")
    active_jobs = connect_duckdb(folder).sql("""
        SELECT job_id, "trigger".schedule.quartz_cron_expression AS cron,
               "trigger".schedule.timezone_id AS tz, change_time,
               (SELECT coalesce(list(period_start_time), []) FROM job_run_timeline t WHERE t.job_id = jobs.job_id)
        FROM jobs
        QUALIFY delete_time IS NULL AND trigger_type = 'CRON' AND paused IS NOT TRUE AND 1 = row_number() OVER (
            PARTITION BY job_id
            ORDER BY change_time DESC, delete_time DESC, trigger_type DESC, paused DESC, cron DESC, tz DESC
        )
    """)
    expected = [
        (
            (job_id, *expected_counts(cron, zone, change_time, start_times, NOW))
            if zone and cron and cron.count(" ") >= 5
            else (job_id, False, None, None, None)
        )
        for job_id, cron, zone, change_time, start_times in active_jobs.fetchall()
    ]
    sources = Sources.in_folder(spark, folder)
    assert rows(
        find_missed_cron_runs(sources.jobs, sources.timeline, NOW)
    ) == sort_rows(expected)
