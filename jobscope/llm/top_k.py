"""Exact top-k search by inner product, with no-random-access aggregation (Fagin, Lotem and Naor, 2003).

Each dimension has a list of its non-zero components, sorted by descending magnitude. The lists are scanned in
lockstep. Scanned entries give every candidate a partial score, and the next unread entries bound the remainder.
A query terminates early once no candidate outside its top k has an upper bound that reaches the k-th lower bound.
Exact scores are then computed for the top k only.

Candidates are partitioned into shards and queries into blocks, both of bounded size. Every block searches every
shard, and the per-shard results are merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from jobscope.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from jobscope.operators.partitioning import get_shuffle_partitions
from jobscope.operators.ranking import max_row_per_key, top_n_per_key

# Fraction of each list scanned at each early-termination check.
_SCAN_FRACTIONS = (1 / 8, 1 / 2, 3 / 4, 15 / 16, 1)
_QUERY_BATCH_SIZE = 32


class SortedLists:
    """Per-dimension sorted lists of a [candidate, dimension] matrix, with the state of a sequential scan."""

    def __init__(self, vectors: np.ndarray):
        self._rows = np.argsort(-np.abs(vectors.T), axis=1)
        self._values = np.take_along_axis(vectors.T, self._rows, axis=1)
        self._lengths = np.count_nonzero(vectors, axis=0)
        self._depths = np.zeros_like(self._lengths)
        self._read = np.zeros(self._values.shape, vectors.dtype)
        self._unread_at_most = np.zeros_like(self._read)

    def read_to(self, fraction: float) -> None:
        """Advance the scan until `fraction` of each list has been read."""
        depths = np.ceil(self._lengths * fraction).astype(int)
        for dimension, (start, end) in enumerate(zip(self._depths, depths)):
            values = self._values[dimension]
            scanned_values = self._read[dimension]
            scanned_values[self._rows[dimension, start:end]] = values[start:end]
            self._unread_at_most[dimension] = (scanned_values == 0) * np.abs(
                values[end : end + 1]
            ).sum()
        self._depths = depths

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds, each with shape [query, candidate]."""
        partial_scores = queries @ self._read
        max_remainder = np.abs(queries) @ self._unread_at_most
        return partial_scores - max_remainder, np.add(
            partial_scores, max_remainder, out=partial_scores
        )


def iter_top_k_candidates(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """Yield (fraction scanned, query indices, candidate indices) for each query's top `k`, including ties."""
    sorted_lists = SortedLists(vectors)
    pending = np.arange(len(queries))
    k = min(k, len(vectors))
    for fraction in _SCAN_FRACTIONS:
        sorted_lists.read_to(fraction)
        next_pending = []
        for batch in np.array_split(
            pending, math.ceil(len(pending) / _QUERY_BATCH_SIZE)
        ):
            lower, upper = sorted_lists.bounds(queries[batch])
            lower.partition(-k, axis=1)
            may_qualify = upper >= lower[:, [-k]]
            is_resolved = (np.count_nonzero(may_qualify, axis=1) == k) | (fraction == 1)
            query_idx, candidate_idx = np.divmod(
                np.flatnonzero(may_qualify[is_resolved]), len(vectors)
            )
            yield fraction, batch[is_resolved][query_idx], candidate_idx
            next_pending.append(batch[~is_resolved])
        if not len(pending := np.concatenate(next_pending)):
            break


def _search_shard(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top `k` candidates in one shard for each query in one block, excluding self-matches."""
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        query_matrix, candidate_matrix = _to_padded_matrices(
            queries["vector"], candidates["vector"]
        )
        query_ids = queries["id"].to_numpy()
        candidate_ids = candidates["id"].to_numpy()
        for _, query_idx, candidate_idx in iter_top_k_candidates(
            query_matrix, candidate_matrix, k + 1
        ):
            is_not_self = query_ids[query_idx] != candidate_ids[candidate_idx]
            query_idx, candidate_idx = (
                query_idx[is_not_self],
                candidate_idx[is_not_self],
            )
            (rows, row_idx), (columns, column_idx) = (
                np.unique(indices, return_inverse=True)
                for indices in (query_idx, candidate_idx)
            )
            scores = (query_matrix[rows] @ candidate_matrix[columns].T)[
                row_idx, column_idx
            ].astype(np.int64)
            top_idx = np.lexsort((candidate_ids[candidate_idx], -scores, row_idx))[
                concat_ranges(0, np.bincount(row_idx)) < k
            ]
            results.append(
                np.stack(
                    [
                        query_ids[query_idx[top_idx]],
                        candidate_ids[candidate_idx[top_idx]],
                        scores[top_idx],
                    ]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert two vector columns to zero-padded matrices, in the fastest dtype that keeps inner products exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    values = [pc.list_flatten(column).to_numpy() for column in columns]
    width = max(int(column_lengths.max()) for column_lengths in lengths)
    score_bound = width * math.prod(
        max(int(column_values.max(initial=1)), -int(column_values.min(initial=0)))
        for column_values in values
    )
    if score_bound >= 2**63:
        raise OverflowError(
            "the components are so large that a score might not fit 64 bits"
        )
    dtype = (
        np.float32
        if score_bound <= 2**24
        else np.float64 if score_bound <= 2**53 else np.int64
    )
    matrices = [
        np.zeros((len(column_lengths), width), dtype) for column_lengths in lengths
    ]
    for matrix, column_lengths, column_values in zip(matrices, lengths, values):
        matrix[
            offsets_to_row_indices(lengths_to_offsets(column_lengths)),
            concat_ranges(0, column_lengths),
        ] = column_values
    return matrices


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x), or to null if x is null or not finite."""
    return transform(
        vector, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    shard_rows: int = 8192,
    block_rows: int = 2048,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the `k` candidates with the highest inner product per query.

    Both inputs are (vec_id, vector) with integer components. Ranks start at 1, ties go to the smaller `vec_id`,
    and self-matches (same id) are excluded. A query with fewer than `k` candidates returns all of them. Rows with
    a null id, vector or component are dropped, and shorter vectors are zero-padded. Rows are deduplicated by id,
    keeping the greatest vector. The job fails if a score could overflow 64 bits.

    Each task processes about `shard_rows` candidates and `block_rows` queries. Neither setting affects the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    num_buckets = {
        "block": 1 + queries.count() // block_rows,
        "shard": 1 + candidates.count() // shard_rows,
    }

    def group_by_block_and_shard(
        df: DataFrame, hash_col: str, replicate_col: str
    ) -> DataFrame:
        non_null_df = df.select(
            col("vec_id").cast("long").alias("id"), col("vector").cast("array<long>")
        ).dropna()
        replicated_df = max_row_per_key(
            non_null_df.filter(forall("vector", isnotnull)), ["id"], "vector"
        ).select(
            "id",
            "vector",
            pmod(xxhash64("id"), lit(num_buckets[hash_col]))
            .cast("int")
            .alias(hash_col),
            explode(sequence(lit(0), lit(num_buckets[replicate_col] - 1))).alias(
                replicate_col
            ),
        )
        # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
        return replicated_df.repartition(
            get_shuffle_partitions(df), "block", "shard"
        ).groupBy("block", "shard")

    cogrouped = group_by_block_and_shard(queries, "block", "shard").cogroup(
        group_by_block_and_shard(candidates, "shard", "block")
    )
    shard_top_k_df = cogrouped.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k),
        "query_id long, vec_id long, score long",
    )
    ranked_df = top_n_per_key(
        shard_top_k_df, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
    )
    return ranked_df.select("query_id", col("rank").cast("int"), "vec_id", "score")
