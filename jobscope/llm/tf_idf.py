"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

One row per shingle would be many times larger than the text. Instead, texts are partitioned into blocks and shingle
hashes into shards, both of bounded size. Each block sends each shard one packed list of its distinct shingles
with their counts, and receives the corpus totals in the same order. This pre-aggregation limits skew: a shingle
that occurs in every text adds only one entry per block to its shard.
"""

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from jobscope.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from jobscope.llm.batches import chunks
from jobscope.llm.words import TokenizedTexts, hash_spans
from jobscope.operators.partitioning import get_shuffle_partitions

BLOCK_BYTES = 1 << 22

_BLOCKS_PER_SHARD = 2
# The high bits of a hash select the shard; the low six bytes identify the shingle within that shard.
_FINGERPRINT_DTYPE = np.dtype([("low", "<u4"), ("high", "<u2")])
_VECTOR_SCHEMA = (
    "text_key binary, shingles binary, weights binary, own_weight double, rarity double"
)


def _hash_shingles(block: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and row index. A text with at least one but under `size` words is one shingle."""
    hashes, counts = [], []
    for _, texts in chunks(block):
        words = TokenizedTexts(texts)
        lengths = np.diff(words.offsets)
        counts.append(np.maximum(lengths - size + 1, lengths > 0))
        starts = concat_ranges(words.offsets[:-1], counts[-1])
        hashes.append(
            hash_spans(
                words.hashes,
                starts,
                starts + np.minimum(lengths, size).repeat(counts[-1]),
            )
        )
    return np.concatenate(hashes), np.arange(len(block)).repeat(np.concatenate(counts))


class _Postings:
    """A block's term frequencies as (`rows`, `entries`, `counts`); `entries` index the sorted `distinct` shingles."""

    def __init__(self, block: pa.Table, size: int):
        hashes, rows = _hash_shingles(block, size)
        self.distinct, shingle_indices = np.unique(hashes, return_inverse=True)
        pairs, self.counts = np.unique(rows << 32 | shingle_indices, return_counts=True)
        self.rows = pairs >> 32
        self.entries = pairs & 0xFFFFFFFF


def _count_block_shingles(block: pa.Table, size: int, num_shards: int) -> pa.Table:
    postings = _Postings(block, size)
    shard_ids, lengths = np.unique(
        ((postings.distinct >> 32) * num_shards >> 32).astype(np.int64),
        return_counts=True,
    )
    fingerprints = np.empty(len(postings.distinct), _FINGERPRINT_DTYPE)
    fingerprints["low"], fingerprints["high"] = (
        postings.distinct,
        postings.distinct >> 32,
    )
    offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(shard_ids)),
            "shard": shard_ids,
            "fingerprints": to_binary(fingerprints, offsets),
            "counts": to_binary(
                np.bincount(postings.entries).astype(np.int32), offsets
            ),
        }
    )


def _count_corpus_shingles(shard: pa.Table) -> pa.Table:
    fingerprints, offsets = from_binary(shard["fingerprints"], _FINGERPRINT_DTYPE)
    _, shingle_indices = np.unique(
        fingerprints["high"].astype(np.int64) << 32 | fingerprints["low"],
        return_inverse=True,
    )
    totals = np.bincount(
        shingle_indices, from_binary(shard["counts"], np.int32)[0]
    ).astype(np.float32)
    return shard.select(["block", "shard"]).append_column(
        "totals", to_binary(totals[shingle_indices], offsets)
    )


def _scaled_idf(doc_freq: np.ndarray, num_docs: int) -> np.ndarray:
    """Return the IDF, scaled to the range 1 to 2.

    Without scaling, a heavily duplicated text has negligible weight compared with one changed word, so its
    near-duplicates no longer score as similar. The effect grows with corpus size.
    """
    return 1 + np.log((1 + num_docs) / (1 + doc_freq)) / math.log(1 + num_docs)


def _vectorize_block(
    block: pa.Table,
    shard_totals: pa.Table,
    size: int,
    num_docs: int,
    min_shared_ratio: float,
) -> pa.Table:
    postings = _Postings(block, size)
    doc_freq = from_binary(shard_totals.sort_by("shard")["totals"], np.float32)[0][
        postings.entries
    ]
    # Use sublinear TF so that one phrase repeated in two texts does not outweigh all their differences.
    tf = 1 + np.log(postings.counts.astype(np.float32))
    weights = tf * _scaled_idf(doc_freq, num_docs)
    total_weight, unique_weight, total_tf = map(
        np.bincount,
        repeat(postings.rows),
        (weights, weights * (doc_freq == 1), tf),
        repeat(len(block)),
    )
    row_mask = (total_weight > unique_weight) & (
        total_weight - unique_weight >= min_shared_ratio * total_weight
    )
    posting_mask = (doc_freq > 1) & row_mask[postings.rows]
    offsets = lengths_to_offsets(
        np.bincount(postings.rows[posting_mask], minlength=len(block))[row_mask]
    )
    return pa.table(
        {
            "text_key": block["text_key"].filter(row_mask),
            "shingles": to_binary(
                postings.distinct[postings.entries[posting_mask]], offsets
            ),
            "weights": to_binary(weights[posting_mask], offsets),
            "own_weight": pa.array(unique_weight[row_mask], pa.float64()),
            "rarity": total_weight[row_mask] / total_tf[row_mask],
        }
    )


def build_shingle_vectors(
    texts: DataFrame,
    num_docs: int,
    total_bytes: int,
    size: int,
    min_shared_ratio: float,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Build TF-IDF vectors (text_key, shingles, weights, own_weight, rarity) from `texts` (doc_id, text_key, text).

    `texts` has `num_docs` rows and `total_bytes` of text. The weight of a `size`-word shingle is TF * IDF, where
    TF = 1 + ln(count in the text) and IDF = 1 + ln((1 + num_docs) / (1 + document frequency)) / ln(1 + num_docs).
    `shingles` (sorted 64-bit hashes) and `weights` (32-bit floats) cover only shingles that also occur in another
    row. The rest can never match, so storing only their sum, `own_weight`, is lossless. `rarity` is the
    TF-weighted mean IDF.

    Rows that share less than `min_shared_ratio` of their weight with the rest of the corpus are dropped.
    """
    num_blocks = max(
        math.ceil((total_bytes + 64 * num_docs) / block_bytes),
        get_shuffle_partitions(texts),
    )
    num_shards = math.ceil(num_blocks / _BLOCKS_PER_SHARD)
    blocks_df = texts.select(
        pmod(xxhash64("doc_id", "text_key"), lit(num_blocks)).alias("block"),
        "text_key",
        "text",
    )
    doc_freq_df = (
        blocks_df.groupBy("block")
        .applyInArrow(
            lambda block: _count_block_shingles(block, size, num_shards),
            "block long, shard long, fingerprints binary, counts binary",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _count_corpus_shingles(shard),
            "block long, shard long, totals binary",
        )
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(doc_freq_df.groupBy("block"))
        .applyInArrow(
            lambda block, totals: _vectorize_block(
                block, totals, size, num_docs, min_shared_ratio
            ),
            _VECTOR_SCHEMA,
        )
    )
