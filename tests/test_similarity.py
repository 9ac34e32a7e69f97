"""Test set similarity and the fuzzy text join against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from jobscope.analytics import views
from jobscope.answering.requests import suggest_job_names
from jobscope.operators import similarity
from jobscope.sources import Sources
from tests.support import make_df, sort_rows, rows, get_sample_folder


def edit_distance(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        current = [i]
        for j, y in enumerate(b, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]


def find_closest_match(text: str, candidates) -> tuple[int, str] | None:
    scored_candidates = [
        (edit_distance(text.lower(), other.lower()), other)
        for other in candidates
        if abs(len(text) - len(other)) <= 2
    ]
    return min((match for match in scored_candidates if match[0] <= 2), default=None)


def create_items_df(spark, sets: dict):
    return make_df(
        spark,
        "id int, item string",
        [(key, str(item)) for key, items in sets.items() for item in items],
    )


@pytest.mark.parametrize("threshold", ["0.5", "0.7"])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(5)
    sets = {key: {0, *rng.sample(range(11), rng.randrange(0, 11))} for key in range(90)}
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        >= Fraction(threshold)
    ]
    assert (
        rows(
            similarity.find_similar_sets(create_items_df(spark, sets), float(threshold))
        )
        == expected
    )


def test_items_common_to_all_sets_generate_no_candidate_pairs(spark, monkeypatch):
    candidates = []
    original_count_shared = similarity._count_shared
    monkeypatch.setattr(
        similarity,
        "_count_shared",
        lambda pairs, items: candidates.append(pairs)
        or original_count_shared(pairs, items),
    )
    sets = {key: {"calendar", "audit", "rates", f"own {key}"} for key in range(200)}
    assert similarity.find_similar_sets(create_items_df(spark, sets), 0.7).isEmpty()
    assert candidates[0].isEmpty()


def test_job_name_suggestions_match_brute_force_on_sample_requests(spark):
    sources = Sources.in_folder(spark, get_sample_folder("sf0.01"))
    name_index = views.build_name_index(sources.jobs)
    ids_by_name = dict(rows(name_index, "job_name", "job_id"))
    expected = []
    for name in {
        name
        for (name,) in rows(sources.requests, "job_name")
        if name and name not in ids_by_name
    }:
        distance, suggestion = find_closest_match(name, ids_by_name) or (None, None)
        expected.append((name, suggestion, distance, ids_by_name.get(suggestion)))
    assert rows(suggest_job_names(sources.requests, name_index)) == sort_rows(expected)
