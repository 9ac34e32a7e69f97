import random

import numpy as np
import pytest

from jobscope.llm import queries
from jobscope.llm.recurrent import GruForwardPass, init_weights
from jobscope.llm.toxicity import (
    WINDOW_STRIDE,
    WINDOW_WORDS,
    SlidingWindows,
    score_toxicity,
    train_toxicity_model,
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

# Synthetic words used in place of real insults.
INSULTS = ["grubbleton", "snarfwit", "drizzlebrain"]


def insulting(rng: random.Random, count: int) -> str:
    tokens = words(rng, count)
    tokens.insert(rng.randrange(count), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        (insulting if i % 3 == 0 else prose)(rng, rng.randint(5, 90))
        for i in range(300)
    ]
    labels = [(i, int(i % 3 == 0)) for i in range(300)] + [
        (300, 0),
        (301, None),
        (999, 1),
    ]
    return train_toxicity_model(
        make_documents_df(spark, [*texts, None, "ka"]),
        make_df(spark, "doc_id long, toxic int", labels),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in init_weights(rng, inputs=3, hidden=4).items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    word_mask = np.arange(5)[:, None] < [5, 2, 0]
    logit_grads = rng.normal(size=3)
    weight_grads, input_grads = GruForwardPass(weights, inputs, word_mask).gradients(
        logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        assert_gradient_matches_numeric(
            lambda: GruForwardPass(weights, inputs, word_mask).logits @ logit_grads,
            values,
            gradient,
        )


@pytest.mark.parametrize(
    "count", [0, 1, WINDOW_WORDS, WINDOW_WORDS + 1, WINDOW_WORDS + WINDOW_STRIDE, 1000]
)
def test_windows_overlap_and_cover_every_word(count):
    windows = SlidingWindows(np.array([0, count]))
    assert (windows.starts[0], windows.ends[-1]) == (0, count)
    assert (
        windows.ends[:-1] - windows.starts[1:] == WINDOW_WORDS - WINDOW_STRIDE
    ).all()


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(1)
    texts = [
        (insulting if i % 2 else prose)(rng, rng.randint(3, 300)) for i in range(100)
    ]
    scores = rows(
        score_toxicity(make_documents_df(spark, texts), model), "doc_id", "score"
    )
    assert (
        sum(
            (score >= queries.DECISION_THRESHOLD) == doc_id % 2
            for doc_id, score in scores
        )
        >= 98
    )


def test_detects_and_locates_insult_at_end_of_long_text(spark, model):
    text = f"{prose(random.Random(2), 50_000)} Snarfwit!"
    (row,) = score_toxicity(make_documents_df(spark, [text]), model).collect()
    assert row.score >= queries.DECISION_THRESHOLD and text[
        row.worst_start : row.worst_end
    ].endswith("Snarfwit")


def test_subword_features_generalize_to_unseen_inflections(model):
    (inflected_score, unrelated_score), *_ = model.score(
        ["kalo grubbletons mina", "kalo voxjuqyxvoq mina"]
    )
    assert inflected_score > 2 * unrelated_score


def test_edge_case_documents(spark, model):
    scores_df = score_toxicity(make_edge_case_documents_df(spark), model)
    rows_by_doc_id = collect_by_doc_id(scores_df)
    assert [rows_by_doc_id[doc_id][1:] for doc_id in range(3)] == 3 * [(0.0, 0, 0)]
    assert scores_df.count() == 8 and all(
        0 <= row.score < queries.DECISION_THRESHOLD for row in rows_by_doc_id.values()
    )


def test_empty_tables(spark, model):
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()
    untrained_model = train_toxicity_model(
        make_documents_df(spark, []), make_df(spark, "doc_id long, toxic int", [])
    )
    assert (
        score_toxicity(make_documents_df(spark, ["kalo"]), untrained_model)
        .first()
        .score
        < queries.DECISION_THRESHOLD
    )


def test_held_out_f1_score_on_sample_data(spark):
    folder = get_sample_folder("sf0.1")
    held_out_df = queries.compute_toxicity_scores(spark, folder).filter("held_out")
    label_pairs = rows(
        held_out_df.join(queries.read_table(spark, folder, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    true_positives = label_pairs.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + label_pairs.count((1, 0)) + label_pairs.count((0, 1)))
        >= 0.9
    )
