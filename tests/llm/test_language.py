import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from jobscope.llm import queries
from jobscope.llm.language import (
    ForwardBackward,
    identify_languages,
    train_language_model,
)
from tests.llm.support import (
    SYLLABLES,
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_documents_df,
    prose,
)
from tests.support import make_df, rows, get_sample_folder


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    examples = [
        (prose(rng, 60, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    examples += [(None, "aa"), ("kalo", None), ("123", "no words")]
    training_rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    return train_language_model(
        make_df(spark, "doc_id long, text string, lang string", training_rows)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8])
    emissions = rng.normal(size=(8, 3))
    transition = rng.normal(size=(3, 3))
    expected_marginals = np.zeros((8, 3))
    expected_transitions = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        positions = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=len(positions))), int)
        path_weights = np.exp(
            emissions[positions, paths].sum(axis=1)
            + transition[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            expected_marginals[positions, path] += probability
            np.add.at(expected_transitions, (path[:-1], path[1:]), probability)
    forward_backward = ForwardBackward(emissions, offsets, transition)
    np.testing.assert_allclose(forward_backward.marginals(), expected_marginals)
    np.testing.assert_allclose(
        forward_backward.expected_transitions(np.array([0, 2, 3, 4, 5])),
        expected_transitions,
    )


def test_learned_transitions_favor_same_language(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert model.weights["transition"].argmax(axis=1).tolist() == [0, 1, 2]


def test_detects_language_switches_at_word_boundaries(spark, model):
    rng = random.Random(1)
    segments = [
        (prose(rng, count, language), language)
        for count, language in ((10, "aa"), (30, "bb"), (5, "aa"))
    ]
    text = "🙂 " + ", ".join(segment for segment, _ in segments)
    (row,) = identify_languages(make_documents_df(spark, [text]), model).collect()
    assert [(text[span.start : span.end], span.lang) for span in row.spans] == segments
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(30 / 45, abs=0.02))


def test_prediction_uses_full_text_of_long_document(spark, model):
    rng = random.Random(2)
    text = f"{prose(rng, 20_000, 'aa')} {prose(rng, 30_000, 'cc')}"
    assert rows(
        identify_languages(make_documents_df(spark, [text]), model), "lang_pred"
    ) == [("cc",)]


def test_handles_edge_case_rows(spark, model):
    result_df = identify_languages(make_edge_case_documents_df(spark), model)
    rows_by_id = collect_by_doc_id(result_df)
    assert [rows_by_id[doc_id][1:] for doc_id in range(4)] == 4 * [("und", 0.0, [])]
    assert [rows_by_id[doc_id].lang_pred for doc_id in (4, 5, None)] == 3 * ["aa"]
    assert result_df.count() == 8 and all(
        0 <= row.score <= 1 for row in rows_by_id.values()
    )
    assert rows(
        identify_languages(
            make_documents_df(spark, [None, "\N{COMBINING ACUTE ACCENT}"]), model
        ),
        "lang_pred",
    ) == [
        ("und",),
        ("und",),
    ]


def test_handles_empty_input(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()
    untrained_model = train_language_model(
        make_df(spark, "doc_id long, text string, lang string", [])
    )
    assert rows(
        identify_languages(make_documents_df(spark, ["kalo"]), untrained_model)
    ) == [(0, "und", 0.0, [])]


def test_held_out_accuracy_on_sample_data(spark):
    folder = get_sample_folder("sf0.01")
    held_out_df = queries.predict_document_languages(spark, folder).filter("held_out")
    joined_df = held_out_df.join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    )
    assert joined_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] >= 0.97
