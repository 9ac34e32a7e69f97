import math

import duckdb
import numpy as np
import pytest

from jobscope.llm import queries
from jobscope.llm.top_k import (
    SortedLists,
    quantize,
    iter_top_k_candidates,
    top_k_inner_product,
)
from tests.support import assert_same_table, make_df, rows, get_sample_folder


def make_vectors_df(spark, pairs):
    return make_df(
        spark,
        "vec_id long, vector array<long>, score string",
        [(*pair, "extra") for pair in pairs],
    )


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = [
            (-sum(map(math.prod, zip(vectors[query_id], vectors[vec_id]))), vec_id)
            for vec_id in vectors
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def test_bounds_contain_and_converge_to_exact_score():
    vectors, query_vectors = np.split(
        np.random.default_rng(0).integers(-9, 10, (60, 7)), [50]
    )
    sorted_lists, gap = SortedLists(vectors), np.inf
    for fraction in (0, 0.1, 0.5, 0.9, 1):
        sorted_lists.read_to(fraction)
        lower, upper = sorted_lists.bounds(query_vectors)
        assert (
            (lower <= query_vectors @ vectors.T)
            & (query_vectors @ vectors.T <= upper)
            & (upper - lower <= gap)
        ).all()
        gap = upper - lower
    assert not gap.any()


def test_search_stops_early_when_top_k_is_well_separated():
    vectors = np.random.default_rng(0).integers(-3, 4, (500, 8))
    vectors[[7, 70, 170]] += 50
    results = [
        (depth, candidates.tolist())
        for depth, _, candidates in iter_top_k_candidates(
            np.ones((1, 8), int), vectors, k=3
        )
    ]
    assert results == [(1 / 8, [7, 70, 170])]


@pytest.mark.parametrize("largest", [1, 40, 100_000, 500_000_000])
def test_results_match_brute_force_across_shards_and_blocks(spark, largest):
    matrix = np.random.default_rng(largest).integers(-largest, largest + 1, (150, 6))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -20))
    vectors_df = make_vectors_df(spark, vectors.items())
    top_k_df = top_k_inner_product(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 7, shard_rows=40, block_rows=8
    )
    assert rows(top_k_df) == brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 5 == 0], 7
    )


def test_handles_nulls_duplicates_and_ragged_vectors(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [0, 0, 5]}
    vectors_df = make_vectors_df(
        spark,
        [
            *valid_vectors.items(),
            (1, [1, 2]),
            (2, [-3]),
            (5, None),
            (6, [1, None]),
            (None, [9, 9]),
        ],
    )
    assert rows(top_k_inner_product(vectors_df, vectors_df, 20)) == brute_force_top_k(
        valid_vectors, list(valid_vectors), 20
    )


def test_empty_and_single_row_tables(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for queries_df, candidates_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert rows(top_k_inner_product(queries_df, candidates_df, 3)) == []


def test_quantize_floors_values_and_maps_non_finite_to_null(spark):
    vectors_df = make_df(
        spark, "vector array<float>", [([0.5, -0.001, math.nan, -math.inf, None],)]
    )
    assert vectors_df.select(quantize("vector", 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
    ]


def test_nearest_vectors_query_matches_reference_sql(spark):
    folder = get_sample_folder("sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/embeddings.parquet").create_view("embeddings")
    assert_same_table(
        queries.find_nearest_vectors(spark, folder).toArrow(),
        connection,
        queries.NEAREST_VECTORS_SQL,
    )
