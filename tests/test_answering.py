"""Tests for stored answers, transcripts, natural-language and multi-step answers. All conversations are synthetic."""

import json
from jobscope.answering.facts import Facts, MaterializedFacts
from jobscope.plans.catalog import PLANS
from jobscope.sources import Sources
from jobscope.sources.schemas import METADATA_TABLES
from tests.estate import (
    FAILURE_REPORT,
    LINEAGE_REPORT,
    make_sample_sources,
    concat_chunks,
    make_questions_df,
)
from tests.support import make_df, get_physical_plan, rows, table

LIST_QUESTIONS = [(None, "Which jobs failed?"), (None, "Which tables does job 1 read?")]


def test_materialized_facts_scan_timeline_only_for_long_histories(
    spark, awkward_folder
):
    sources = Sources.in_folder(spark, awkward_folder)
    materialized_facts = MaterializedFacts(sources, history_length=3)
    for n, reads_timeline in ((3, False), (4, True)):
        requests_df = make_df(spark, "job_id string, n int", [("1", n), ("10", 1)])
        assert rows(materialized_facts.history(requests_df)) == rows(
            Facts(sources).history(requests_df)
        )
        assert (
            any(
                "job_run_timeline" in path
                for path in materialized_facts.history(requests_df).inputFiles()
            )
            == reads_timeline
        )
    assert "EqualTo(job_id,1)" in get_physical_plan(
        materialized_facts.history(requests_df)
    )


def test_delivered_answers_contain_complete_lists(spark, tmp_path):
    for name in METADATA_TABLES:
        make_sample_sources(spark).table(name).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    make_questions_df(spark, *LIST_QUESTIONS).write.parquet(
        f"{tmp_path}/questions.parquet"
    )
    assert concat_chunks(rows(PLANS["delivered_answers"](spark, str(tmp_path)))) == [
        FAILURE_REPORT,
        LINEAGE_REPORT,
    ]
