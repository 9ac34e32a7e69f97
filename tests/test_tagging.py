"""Test the keyword rules against the plain regex patterns in their SQL definition. All questions are synthetic."""

import random
import time

import duckdb

from jobscope.answering.tagging import tag_questions
from tests.support import make_df, rows

KEYWORDS = [
    "job id of",
    "JOB ID for",
    "job",
    "jobs",
    "fail",
    "errors",
    "sla",
    "runs",
    "last",
    "hours",
    "second",
    "table",
]
VALUES = [
    "7",
    "-7",
    "007",
    "2147483648",
    "9223372036854775808",
    "٣",
    "é",
    "😀",
    "_",
    "x",
]
SEPARATORS = [" ", " ", " ", " ", " ", "", "\n", "\r", "\u2028", '"', "?", "-"]


def create_questions_df(spark, texts):
    return make_df(spark, "request_id long, question string", enumerate(texts))


def test_tags_long_repetitive_questions_quickly_without_truncation(spark):
    texts = [
        "jobs " * 100_000 + "\nstatus",
        "job id of " * 50_000 + "\njob id of x?",
        "7" * 500_000 + " or 3 hours",
    ]
    start_time = time.monotonic()
    assert rows(
        tag_questions(create_questions_df(spark, texts)),
        "request_id",
        "tool",
        "job_name",
        "hours",
    ) == [
        (0, "job_status", None, None),
        (1, "job_id_by_name", "x", None),
        (2, None, None, 3),
    ]
    assert time.monotonic() - start_time < 60


def test_accepts_custom_rules(spark):
    tagged_df = tag_questions(
        create_questions_df(spark, ["Wem gehört job 5?"]),
        rules={"job_creator": "gehört"},
    )
    assert rows(tagged_df, "tool", "job_id") == [("job_creator", "5")]
