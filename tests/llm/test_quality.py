import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from jobscope.llm import queries
from jobscope.llm.quality import (
    PASSAGE_WORDS,
    Passages,
    AttentionPooling,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.support import (
    assert_gradient_matches_numeric,
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_documents_df,
    prose,
    words,
)
from tests.support import make_df, rows, get_sample_folder


def spoiled(rng: random.Random, count: int) -> str:
    """Generate prose with one span of synthetic low-quality text inserted at a random position."""
    doc_words = words(rng, count)
    doc_words.insert(
        rng.randrange(count),
        " ".join(f"{word.upper()}!!" for word in words(rng, 2 * PASSAGE_WORDS)),
    )
    return " ".join(doc_words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        (prose if doc_id % 2 else spoiled)(rng, rng.randint(2, 600))
        for doc_id in range(120)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)] + [(120, 0), (121, None)]
    return train_quality_model(
        make_documents_df(spark, [*texts, None, "ka"]),
        make_df(spark, "doc_id long, quality int", labels),
    )


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.2, values.shape) for name, values in model.weights.items()
    }
    bags = rng.random((9, weights["encoder"].shape[1])), np.array([0, 1, 5, 9])
    grad_logits = rng.normal(size=3)
    for name, gradient in (
        AttentionPooling(weights, *bags).gradients(grad_logits).items()
    ):
        assert_gradient_matches_numeric(
            lambda: AttentionPooling(weights, *bags).logits @ grad_logits,
            weights[name],
            gradient,
        )


def test_passages_cover_all_words_and_are_independent_of_batching():
    rng = random.Random(1)
    texts = ["", prose(rng, 100), "  ", " Ka ka ka! ", prose(rng, PASSAGE_WORDS), ""]
    batched_passages = Passages(texts)
    assert np.diff(batched_passages.word_offsets).tolist() == [
        0,
        33,
        33,
        34,
        0,
        3,
        PASSAGE_WORDS,
        0,
    ]
    np.testing.assert_array_equal(
        batched_passages.features(),
        np.concatenate([Passages([text]).features() for text in texts]),
    )


def test_attention_locates_low_quality_passage(spark, model):
    rng = random.Random(2)
    texts = [(prose if doc_id % 2 else spoiled)(rng, 800) for doc_id in range(40)]
    for doc_id, row in collect_by_doc_id(
        score_quality(make_documents_df(spark, texts), model)
    ).items():
        assert (row.score >= queries.DECISION_THRESHOLD) == doc_id % 2
        assert doc_id % 2 or "!!" in texts[doc_id][row.key_start : row.key_end]


def test_filters_long_document_with_low_quality_ending(spark, model):
    rng = random.Random(3)
    clean_text = prose(rng, 30_000)
    documents_df = make_documents_df(
        spark,
        [clean_text, f"{clean_text} {'!! '.join(words(rng, 3000)).upper()}", None],
    )
    filtered_df = filter_by_quality(documents_df, model, queries.DECISION_THRESHOLD)
    assert filtered_df.columns == documents_df.columns and rows(filtered_df) == rows(
        documents_df.filter("doc_id = 0")
    )


def test_handles_edge_case_rows(spark, model):
    result_df = score_quality(make_edge_case_documents_df(spark), model)
    rows_by_id = collect_by_doc_id(result_df)
    assert [rows_by_id[doc_id][1:] for doc_id in range(3)] == 3 * [(0.0, 0, 0)]
    assert result_df.count() == 8 and all(
        0 <= row.score <= 1 for row in rows_by_id.values()
    )


def test_handles_empty_input(spark, model):
    assert score_quality(make_documents_df(spark, []), model).isEmpty()
    untrained_model = train_quality_model(
        make_documents_df(spark, []), make_df(spark, "doc_id long, quality int", [])
    )
    assert (
        score_quality(make_documents_df(spark, ["kalo"]), untrained_model).first().score
        == 0.5
    )


def test_held_out_accuracy_on_sample_data(spark):
    folder = get_sample_folder("sf0.01")
    held_out_df = queries.compute_quality_scores(spark, folder).filter("held_out")
    joined_df = held_out_df.join(queries.read_table(spark, folder, "labels"), "doc_id")
    assert joined_df.agg(avg(expr("int(quality = predicted)"))).first()[0] >= 0.97
