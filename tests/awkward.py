"""Small synthetic input tables that cover ties, boundary values, nulls, blanks and duplicates.

Each column is sampled from a small set of values, so that rows collide often and exercise every tie-breaking rule.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from jobscope.answering import tools
from jobscope.sources.schemas import SCHEMAS
from tests.support import ago, make_arrow_table

_TICK = timedelta(microseconds=1)
_HOUR_OFFSETS = (-1, 0, 0.5, 1, 1.5, 23, 24, 48, 72, 96, 168, 192, 336, 720, 900)

JOB_IDS = ["1", "1", "1", "1", "10", "2", "3", "30", "4", "5", "6", "7", " 7", "", "x"]
NAMES = [
    None,
    "",
    " ",
    "load",
    "Load",
    "load ",
    "[dev ana] load",
    "é",
    "e\u0301",
    "😀",
    "～",
    "it's",
]
USERS = [None, "", " ", "ana", "Ana", "bo", "Unknown"]
STATES = [
    None,
    None,
    "",
    "SUCCEEDED",
    "SUCCEEDED",
    "SUCCEEDED",
    "FAILED",
    "ERROR",
    "TIMEDOUT",
    "TIMED_OUT",
    "failed",
]
TASK_KEYS = ["a", "A", "b", "c", "d", "e", ""]
TABLES = [
    None,
    "",
    "..",
    "solo",
    "a.b",
    "a.b.c.d",
    "C.s.t0",
    *[f"c.s{i % 2}.t{i}" for i in range(24)],
]
QUESTIONS = [
    None,
    "",
    "hello",
    "status of job {id}?",
    "STATUS OF JOB {id}",
    "and its state?",
    'who owns "{name}"?',
    "job id of {name}?",
    "job id for {name}?\n",
    "job id for {name}\r??",
    'job id of ""',
    "last {n} runs of job {id}",
    "history, last 99999999999 runs",
    "jobs that failed in {n} hours",
    "jobs\nfailed",
    "jobs\u2028failed in 7-{n} hours",
    "erroring jobs",
    "sla of {n} seconds",
    "éslaé job {id} 400 seconds",
    "sla_ or task",
    '"sla" tables of job "x"{id}',
    "cron of job ٣",
    "lineage of job {id}x or job {id}",
]


def write_edge_case_tables(folder: Path, seed: int) -> None:
    records = generate_edge_case_records(seed)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, records.get(name, [])), folder / f"{name}.parquet"
        )


def generate_edge_case_records(seed: int) -> dict[str, list[dict]]:
    generator = _RecordGenerator(seed)
    return {
        "jobs": generator.with_repeats(generator.job, 160) + _idle_jobs(),
        "job_run_timeline": generator.with_repeats(generator.period, 500)
        + _idle_jobs()[:-1],
        "job_tasks": generator.with_repeats(generator.task, 300) + _cloned_tasks(),
        "table_lineage": generator.with_repeats(generator.event, 170)
        + _similar_events(),
        "requests": [
            generator.request(request_id)
            for request_id in generator.sample(range(-50, 5000), 250)
        ],
        "questions": [
            generator.question(request_id)
            for request_id in generator.sample(range(-50, 5000), 250)
        ],
        "transcript": 2
        * [
            {"thread_id": thread_id, "turn": 4, "role": "user"}
            for thread_id in ("default", "", "gone")
        ],
    }


class _RecordGenerator(random.Random):
    def with_repeats(self, make_record, count: int) -> list[dict]:
        records = [make_record() for _ in range(count)]
        return records + self.choices(records, k=count // 5)

    def moment(self):
        return (
            ago(hours=self.choice(_HOUR_OFFSETS))
            + self.choice([0, 0, 0, 0, -1, 1, 120_000]) * _TICK
        )

    def job_id(self) -> str:
        return (
            self.choice(JOB_IDS)
            if self.random() < 0.7
            else str(self.randrange(100, 160))
        )

    def thread(self):
        return self.choice(
            [None, None, "default", "", "t", "T", f"short-{self.randrange(20)}"]
        )

    def job(self) -> dict:
        schedule = {
            "quartz_cron_expression": self.choice([None, "", "0 0 * * * ?"]),
            "timezone_id": self.choice([None, "UTC"]),
        }
        periodic = {
            "interval": self.choice([None, 0, -1, 1, 1, 24]),
            "units": self.choice([None, "HOURS", "HOURS", "DAYS"]),
        }
        return {
            "job_id": self.job_id(),
            "name": self.choice(NAMES),
            **{
                column: self.choice(USERS)
                for column in ("creator_user_name", "run_as_user_name", "creator_id")
            },
            "change_time": ago(hours=self.choice([24, 24, 96, 720, 900, 900])),
            "delete_time": self.moment() if self.random() < 0.15 else None,
            "trigger_type": self.choice([None, "", "CRON", "PERIODIC", "PERIODIC"]),
            "paused": self.choice([None, False, False, True]),
            "trigger": self.choice(
                [
                    None,
                    {},
                    {"periodic": periodic},
                    *3 * [{"schedule": schedule, "periodic": periodic}],
                ]
            ),
        }

    def period(self) -> dict:
        start = self.moment()
        return {
            "job_id": self.job_id(),
            "run_id": str(self.randrange(5, 25)),
            "result_state": self.choice(STATES),
            "trigger_type": self.choice([None, "CRON", "RETRY"]),
            "period_start_time": start,
            "period_end_time": self.choice(
                [
                    None,
                    *[start + timedelta(minutes=m) for m in (-5, 0, 30, 30, 60, 200)],
                ]
            ),
            "run_duration_seconds": self.choice(
                [None, -3, 0, 1, 2, 400, 401, 1800, 3600, 3601]
            ),
            "termination_code": self.choice([None, "", "UNKNOWN", "OOM"]),
        }

    def task(self) -> dict:
        return {
            "job_id": self.job_id(),
            "task_key": self.choice(TASK_KEYS),
            "depends_on_keys": self.choice(
                [
                    None,
                    *[
                        self.choices([*TASK_KEYS, None, "z"], k=k)
                        for k in (0, 0, 1, 1, 2)
                    ],
                ]
            ),
            "change_time": ago(hours=self.choice([1, 2, 3, 4])),
            "delete_time": self.moment() if self.random() < 0.1 else None,
        }

    def event(self) -> dict:
        # Edges link tables that are close together in TABLES, which produces several connected components and cycles.
        source_idx = self.randrange(len(TABLES))
        target_idx = self.choice(
            [
                0,
                1,
                source_idx,
                source_idx // 8 * 8 + (source_idx + self.choice([1, 1, 2, -1])) % 7,
            ]
        )
        event_time = self.moment()
        job_info = {
            "job_id": self.job_id(),
            "job_run_id": self.choice([None, *map(str, range(5, 25))]),
        }
        return {
            "entity_type": self.choice([None, "job", "NOTEBOOK", *7 * ["JOB"]]),
            "entity_metadata": self.choice(
                [None, {}, {"job_info": {}}, *12 * [{"job_info": job_info}]]
            ),
            "source_table_full_name": TABLES[source_idx],
            "target_table_full_name": TABLES[target_idx],
            "created_by": self.choice(USERS),
            "event_date": event_time.date(),
            "event_time": event_time,
        }

    def request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "thread_id": self.thread(),
            "tool": self.choice(
                [*tools.ALL_TOOLS, *tools.ALL_TOOLS, None, "JOB_STATUS"]
            ),
            "job_id": self.choice([None, "", self.job_id(), self.job_id()]),
            "job_name": self.choice(
                [
                    None,
                    None,
                    None,
                    self.choice(NAMES),
                    self.choice(NAMES),
                    "no such job",
                ]
            ),
            "n": self.choice([None, -1, 0, 1, 3, 2_147_483_647]),
            "hours": self.choice(
                [None, -2, -1, 0, 1, 24, 2_147_483_647, -2_147_483_647]
            ),
            "expected_seconds": self.choice([None, -1, 0, 400]),
        }

    def question(self, request_id: int) -> dict:
        template = self.choice(QUESTIONS)
        return {
            "request_id": request_id,
            "thread_id": self.thread(),
            "question": template
            and template.format(
                id=self.job_id(),
                name=self.choice(NAMES),
                n=self.choice([-1, 0, 2, "024"]),
            ),
            "asked_at": self.choice([None, *9 * [self.moment()]]),
        }


def _idle_jobs() -> list[dict]:
    """Return jobs created or last run at, or just before, the 30-day cutoff. Rows serve as job versions and run periods."""
    cutoff = ago(days=30)
    timestamps = [
        (cutoff, cutoff - _TICK),
        (cutoff - _TICK, cutoff),
        (cutoff - _TICK, cutoff - _TICK),
        (cutoff - _TICK, None),
    ]
    return [
        {
            "job_id": f"idle{i}",
            "run_id": "1",
            "change_time": created_at,
            "period_start_time": last_run_at,
        }
        for i, (created_at, last_run_at) in enumerate(timestamps)
    ]


def _cloned_tasks() -> list[dict]:
    dependencies = {"c1": ["a", "z"], "c2": ["z", "a", "a", None], "c3": ["a"]}
    return [
        {
            "job_id": job_id,
            "task_key": task_key,
            "depends_on_keys": depends_on,
            "change_time": ago(hours=1),
        }
        for job_id, task_b_dependencies in dependencies.items()
        for task_key, depends_on in (
            ("a", None if job_id == "c1" else []),
            ("b", task_b_dependencies),
        )
    ]


def _similar_events() -> list[dict]:
    """Return lineage events for jobs with pairwise similarities of 1, exactly 0.7, and just below 0.7."""
    table_ids_by_job = {
        "s1": range(10),
        "s2": range(10),
        "s3": range(7),
        "s4": range(6),
        "s5": range(1),
        "s6": range(1),
    }
    return [
        {
            "entity_type": "JOB",
            "entity_metadata": {"job_info": {"job_id": job_id}},
            "source_table_full_name": f"c.shared.t{table_id}",
            "event_date": ago(hours=1).date(),
            "event_time": ago(hours=1),
        }
        for job_id, table_ids in table_ids_by_job.items()
        for table_id in table_ids
    ]
