import os
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from jobscope.llm.queries import TOKENIZER_FILE
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents_df,
    prose,
    words,
)
from tests.support import get_env_or_skip, make_df, rows

RNG = random.Random(0)
CLEAN_TEXTS = [prose(RNG, 150) for _ in range(40)]
JUNK_TEXTS = ["!! ".join(words(RNG, 80)).upper() for _ in range(20)]
BENCHMARK_ITEM = prose(RNG, 25)
# Fake token, used only for testing.
TEXT_WITH_SECRET = f"{prose(RNG, 150)} token={'0f' * 12}"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    texts = [
        *CLEAN_TEXTS,
        *JUNK_TEXTS,
        CLEAN_TEXTS[0],
        f"{CLEAN_TEXTS[1]} kalo",
        f"{prose(RNG, 99)} {BENCHMARK_ITEM}",
        TEXT_WITH_SECRET,
        None,
    ]
    tables = {
        "documents": make_documents_df(spark, texts).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": make_df(
            spark,
            "doc_id long, quality int",
            [(doc_id, int(doc_id < 40)) for doc_id in range(60)],
        ),
        "benchmark": make_df(spark, "item_id long, text string", [(0, BENCHMARK_ITEM)]),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_output_sequences_decode_to_cleaned_corpus(spark, folder):
    tokenizer = Tokenizer.from_file(
        os.path.join(get_env_or_skip("TOKENIZER_DIR"), TOKENIZER_FILE)
    )
    chunks = rows(corpus_pipeline.run(spark, folder), "doc_id", "start", "ids")
    decoded = {
        doc_id: tokenizer.decode(
            np.frombuffer(b"".join(chunk[2] for chunk in doc_chunks), "<u4")[
                :-1
            ].tolist()
        )
        for doc_id, doc_chunks in groupby(chunks, key=lambda chunk: chunk[0])
    }
    assert decoded == dict(enumerate(CLEAN_TEXTS)) | {
        63: TEXT_WITH_SECRET.partition("token=")[0] + "[REDACTED]"
    }


def test_redaction_updates_n_chars(spark, folder):
    redacted_df = corpus_pipeline.remove_secrets(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert redacted_df.filter("NOT n_chars <=> length(text)").isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    edge_case_df = make_edge_case_documents_df(spark)
    result_df = stage(spark, edge_case_df, folder)
    assert {row.doc_id for row in result_df.collect()} <= {0, 1, 2, 3, 4, 5, None}
    assert name == "packing" or result_df.dtypes == edge_case_df.dtypes
    assert stage(spark, edge_case_df.limit(0), folder).isEmpty()
