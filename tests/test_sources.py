import json
from datetime import UTC, datetime

import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from jobscope.analytics.lookups import failed_jobs
from jobscope.plans.jobs import check_sources
from jobscope.sources import SchemaError, Sources
from jobscope.sources.profile import profile_tables
from tests.support import (
    NOW,
    connect_duckdb,
    make_df,
    get_physical_plan,
    rows,
    get_sample_folder,
    settings,
    table,
)


def test_source_accepts_catalog_name_path_or_dataframe(spark, tmp_path):
    jobs = table(spark, "jobs", [{"job_id": "1", "change_time": NOW}]).withColumn(
        "extra", lit(1)
    )
    jobs.createOrReplaceTempView("bound_jobs")
    jobs.write.parquet(str(tmp_path / "jobs"))
    for location in ("bound_jobs", str(tmp_path / "jobs"), jobs):
        assert rows(Sources(spark, jobs=location).jobs) == rows(jobs.drop("extra"))


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda jobs: jobs.drop("paused"), "jobs: column paused is missing"),
        (
            lambda jobs: jobs.withColumn("job_id", lit(7)),
            "column job_id is int, expected string",
        ),
        (
            lambda jobs: jobs.withColumn(
                "trigger", jobs.trigger.dropFields("periodic.units")
            ),
            "trigger.periodic.units",
        ),
    ],
)
def test_schema_error_reports_column_name(spark, damage, message):
    with pytest.raises(SchemaError, match=message):
        Sources(spark, jobs=damage(table(spark, "jobs", []))).table("jobs")


def test_unknown_and_unconfigured_tables_are_rejected(spark):
    with pytest.raises(ValueError, match="unknown tables"):
        Sources(spark, job="x")
    with pytest.raises(ValueError, match="no location"):
        Sources(spark).table("jobs")


def test_accepts_tz_aware_timestamps_narrow_integers_and_missing_thread_id(spark):
    asked_at = datetime(2023, 11, 5, 4, 15, 0, 123456)
    questions = make_df(
        spark,
        "request_id int, question string, asked_at timestamp",
        [(1, "", asked_at.replace(tzinfo=UTC))],
    )
    conformed_df = Sources(spark, questions=questions).questions
    assert dict(conformed_df.dtypes)["request_id"] == "bigint"
    assert rows(conformed_df, "asked_at", "thread_id") == [(asked_at, None)]


def test_lookback_filter_on_tz_aware_timestamps_is_pushed_down(
    spark, awkward_folder, tmp_path
):
    ntz_sources = Sources.in_folder(spark, awkward_folder)
    path = str(tmp_path / "timeline")
    utc_settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with settings(spark, utc_settings):
        ntz_sources.timeline.withColumn(
            "period_start_time", col("period_start_time").cast("timestamp")
        ).write.parquet(path)
        failures = failed_jobs(
            Sources(spark, job_run_timeline=path).timeline, ntz_sources.jobs, NOW
        )
        assert "GreaterThanOrEqual(period_start_time" in get_physical_plan(failures)
    assert rows(failures) == rows(
        failed_jobs(ntz_sources.timeline, ntz_sources.jobs, NOW)
    )


def test_profile_counts_nulls_empty_values_and_duplicates(spark):
    ddl = "`odd.name` string, keys array<string>, parent struct<child: int>"
    values = [
        ("", [], None),
        ("", [], None),
        ("", [], {"child": None}),
        (" ", [None], {"child": 0}),
        (None, None, None),
    ]
    assert rows(
        profile_tables(
            {"t": make_df(spark, ddl, values), "empty": make_df(spark, "a int", [])}
        )
    ) == [
        ("empty", "a", 0, 0, 0, 0),
        ("t", "keys", 5, 1, 1, 3),
        ("t", "odd.name", 5, 1, 1, 3),
        ("t", "parent.child", 5, 1, 4, 0),
    ]


def test_sample_table_profile_matches_duckdb(spark):
    folder = get_sample_folder("sf0.001")
    connection = connect_duckdb(folder)
    profile = rows(check_sources(spark, folder))
    assert ("jobs", "trigger.periodic.units") in [row[:2] for row in profile]
    for table_name, column, *counts in profile:
        quoted_column = ".".join(f'"{part}"' for part in column.split("."))
        query = f"""
            SELECT count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table_name})),
                   count(*) FILTER ({quoted_column} IS NULL), count(*) FILTER (to_json({quoted_column})::VARCHAR IN ('""', '[]'))
            FROM {table_name}
        """
        assert [tuple(counts)] == connection.sql(query).fetchall(), (table_name, column)


def get_expected_verdicts(body: str | None) -> list[tuple]:
    """Return the expected (record_no, verdict, question, thread_id) rows, using Python's JSON parser as a reference."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        inputs = json.loads(body, parse_constant=reject_constant)["inputs"]
    except (TypeError, ValueError, KeyError):
        inputs = None
    if not isinstance(inputs, list):
        return [(0, "bad_body", None, None)]
    verdicts = []
    for record_no, record in enumerate(inputs, 1):
        question, thread_id = (
            (record.get("question"), record.get("thread_id"))
            if isinstance(record, dict)
            else (
                None,
                None,
            )
        )
        if isinstance(question, str) and isinstance(thread_id, str | None):
            verdicts.append(
                (
                    record_no,
                    "ok",
                    question,
                    "default" if thread_id is None else thread_id,
                )
            )
        else:
            verdicts.append((record_no, "bad_record", None, None))
    return verdicts


def create_endpoint_calls_df(spark, bodies):
    return table(
        spark,
        "endpoint_calls",
        [
            {"call_id": i, "received_at": NOW, "body": body}
            for i, body in enumerate(bodies)
        ],
    )


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(),
    lambda inner: st.lists(inner)
    | st.dictionaries(st.sampled_from(["question", "thread_id", "inputs", "_"]), inner),
    max_leaves=6,
)
REQUEST_BODIES = st.builds(
    lambda inputs, ensure_ascii, max_length: json.dumps(
        {"inputs": inputs}, ensure_ascii=ensure_ascii
    )[:max_length],
    st.lists(JSON_VALUES, max_size=4),
    st.booleans(),
    st.none() | st.integers(0, 80),
)
