"""Tests for redundant work and partition skew when answering questions. All data is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame

from jobscope.analytics.sql_functions import register_lookups
from jobscope.answering import reports
from jobscope.answering.facts import Facts, MaterializedFacts
from jobscope.sources import Sources
from jobscope.streaming.backfill import backfill
from jobscope.streaming.questions import AnswerStream
from tests.estate import (
    FAILURE_REPORT,
    LINEAGE_REPORT,
    make_sample_sources,
    concat_chunks,
    period,
    task,
)
from tests.support import (
    MULTI_PARTITION_SETTINGS,
    NOW,
    make_df,
    get_physical_plan,
    rows,
    settings,
)


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size for _, size in rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def scans(monkeypatch) -> Counter:
    """Count how many checkpoints and Parquet writes scan each input table."""
    scan_counts = Counter()

    def track_scans(action, get_df):
        def wrapper(instance, *args, **kwargs):
            scan_counts.update(
                path.rpartition("/")[2] for path in get_df(instance).inputFiles()
            )
            return action(instance, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "checkpoint", track_scans(DataFrame.checkpoint, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        track_scans(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    return scan_counts


def test_stream_writes_unchanged_list_only_once(spark, tmp_path):
    texts = 3 * ["Which jobs failed?", "tables of job 1"]
    sources = make_sample_sources(
        spark,
        questions=[
            {"request_id": request_id, "question": text}
            for request_id, text in enumerate(texts)
        ],
    )
    stream = AnswerStream(sources, str(tmp_path), clock=lambda: NOW)
    backfill(stream, sources, batches=2)
    assert (
        spark.read.option("recursiveFileLookup", "true")
        .parquet(stream.store.lists.path)
        .count()
        == 4 + 2
    )
    answer_chunks = rows(
        stream.store.read().in_full(), "request_id", "piece_no", "piece"
    )
    assert concat_chunks(answer_chunks) == 3 * [FAILURE_REPORT, LINEAGE_REPORT]


def test_long_history_is_ranked_once_for_header_and_items(spark, awkward_folder):
    facts = MaterializedFacts(
        Sources.in_folder(spark, awkward_folder), history_length=1
    )
    requests_df = make_df(spark, "job_id string, n int", [("1", 4)])
    chunks_df = reports.history_pieces(requests_df, facts)
    assert "Window" not in get_physical_plan(chunks_df)
    full_report = (
        reports.history_report(requests_df, Facts(facts.sources)).first().report
    )
    assert concat_chunks(rows(chunks_df, "piece_no", "piece")) == [full_report]


def test_failure_lists_for_many_lookback_windows_are_spread_across_partitions(spark):
    sources = make_sample_sources(
        spark, job_run_timeline=[period("1", i / 100, "FAILED") for i in range(100)]
    )
    requests_df = spark.range(1, 1001).select(col("id").cast("int").alias("hours"))
    chunks_df = reports.failure_pieces(requests_df, Facts(sources), NOW)
    assert chunks_df.count() == 1000 * 101 and max_partition_fraction(chunks_df) < 0.3


def test_long_sql_history_is_limited_per_bucket_before_shuffling_by_job(spark):
    register_lookups(
        make_sample_sources(
            spark, job_run_timeline=[period("1", i) for i in range(1500)]
        )
    )
    with settings(spark, MULTI_PARTITION_SETTINGS):
        history_df = spark.sql(
            "SELECT run_rank, run_id FROM job_run_history(n => 1001)"
        )
        assert rows(history_df) == [(i + 1, str(i)) for i in range(1001)]
    final_plan = get_physical_plan(history_df).partition("== Initial Plan ==")[0]
    _, between_shuffles, _ = final_plan.split("Exchange hashpartitioning(job_id")
    assert "share_rank" in between_shuffles and "<= 1001" in between_shuffles
