"""Benchmark contamination detection for training text using spaced-seed hashing (Ma, Tromp and Li, 2002).

A document overlaps a benchmark item when at least 10 words match in a window of 13 aligned words. A seed is a hash
of the words selected by a mask at a given position, so substitutions at ignored positions do not change it.
Documents and items are joined on their seeds, and the alignment around each hit is then verified word by word.

Identical texts are deduplicated before the join and verification. To handle skew, hits for a seed shared by many
documents and many items are distributed across all tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from jobscope.llm.batches import (
    BatchIterator,
    chunks,
    map_batches,
    text_digest,
    text_or_empty,
)
from jobscope.llm.words import HASH_BASE, TokenizedTexts
from jobscope.operators.joins import block_join, lookup_join
from jobscope.operators.partitioning import get_shuffle_partitions
from jobscope.storage import save_step

WINDOW_WORDS, MIN_MATCHES = 13, 10

# For any three substitutions in a 13-word window, at least one of these masks can be placed to avoid them all.
SPACED_SEED_MASKS = ("111111", "11101011", "110100111", "1100011011", "1110000000111")

# Bloom filter settings for benchmark seeds. Exceeding the size cap only sends more false positives to the join.
_FILTER_BITS_PER_SEED = 128
_FILTER_MAX_BYTES = 1 << 26
_FILTER_PROBES = 6


def _compute_seeds(words: TokenizedTexts) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each mask's length and its seed at every position, including seeds that cross text boundaries."""
    for mask in SPACED_SEED_MASKS:
        seeds = np.full(
            max(len(words.hashes) - len(mask) + 1, 0), int(mask, 2), np.uint64
        )
        for position, bit in enumerate(mask):
            if bit == "1":
                seeds ^= words.hashes[position : position + len(seeds)]
                seeds *= HASH_BASE
        yield len(mask), seeds


def _find_seed_hits(
    words: TokenizedTexts, bloom_filter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and values of seeds that lie within a single text and pass the optional `bloom_filter`."""
    hits = []
    for mask_length, seeds in _compute_seeds(words):
        positions = (
            np.arange(len(seeds))
            if bloom_filter is None
            else _probe_bloom_filter(seeds, bloom_filter)
        )
        positions = positions[
            words.owners[positions] == words.owners[positions + mask_length - 1]
        ]
        hits.append((positions, seeds[positions].view(np.int64)))
    return tuple(map(np.concatenate, zip(*hits)))


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter over `seeds`. Each probe sets the bit indexed by the leading bits of the rotated seed."""
    target_bits = seeds.count() * _FILTER_BITS_PER_SEED
    index_bits = math.ceil(
        math.log2(min(max(target_bits, 1 << 16), _FILTER_MAX_BYTES * 8))
    )
    probes = [
        shiftrightunsigned(
            shiftleft("seed", rotation).bitwiseOR(
                shiftrightunsigned("seed", 64 - rotation)
            ),
            64 - index_bits,
        )
        for rotation in _get_probe_rotations()
    ]
    nonzero_words = (
        seeds.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(1 << index_bits - 6, "<i8")
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter.view(np.uint8)


def _get_probe_rotations() -> list[int]:
    return [probe * 64 // _FILTER_PROBES for probe in range(_FILTER_PROBES)]


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that pass every Bloom filter probe."""
    indices = np.arange(len(seeds))
    unused_bits = 65 - (len(bloom_filter) * 8).bit_length()
    for rotation in _get_probe_rotations():
        bit_indices = (
            (seeds << rotation | seeds >> 64 - rotation if rotation else seeds)
            >> unused_bits
        ).view(np.int64)
        hit_indices = np.flatnonzero(
            (
                bloom_filter.take(bit_indices >> 3)
                >> (bit_indices.astype(np.uint8) & 7)
                & 1
            ).view(bool)
        )
        indices = indices[hit_indices]
        seeds = seeds[hit_indices]
    return indices


def _with_seeds(
    rows: DataFrame, key: str, bloom_filter: np.ndarray | None = None
) -> DataFrame:
    """Return (key, text, seeds, digest) for rows with at least one seed. `digest` is a hash identifying the text."""

    def append_seeds(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for chunk, texts in chunks(batch):
                words = TokenizedTexts(texts)
                positions, seeds = _find_seed_hits(words, bloom_filter)
                order = np.argsort(positions)
                offsets = np.searchsorted(positions[order], words.offsets)
                seed_lists = pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), seeds[order]
                )
                yield chunk.append_column("seeds", seed_lists).filter(
                    np.diff(offsets) > 0
                )

    texts_df = rows.select(key, text_or_empty())
    seeded_df = map_batches(
        texts_df,
        append_seeds,
        StructType([*texts_df.schema, *StructType.fromDDL("seeds array<long>")]),
    )
    return save_step(
        seeded_df.withColumns(
            {"seeds": array_distinct("seeds"), "digest": text_digest()}
        )
    )


def verify(text: str, item: str) -> list[tuple[int, int, int, int]]:
    """Return (start, end, words, matches) for each overlap of `item` in `text` that is not contained in another."""
    words = TokenizedTexts([text, item])
    item_start = words.offsets[1]
    text_hashes = words.hashes[:item_start]
    item_hashes = words.hashes[item_start:]
    positions, seeds = _find_seed_hits(words)
    in_text = positions < item_start
    order = np.argsort(seeds[~in_text])
    item_seeds = seeds[~in_text][order]
    item_positions = positions[~in_text][order] - item_start
    low, high = (
        np.searchsorted(item_seeds, seeds[in_text], side) for side in ("left", "right")
    )
    hit_positions, low, high = (
        values[low < high] for values in (positions[in_text], low, high)
    )

    # A seed that repeats in the item gives several candidate alignments. Mark them one occurrence at a time.
    is_aligned = np.zeros(len(words.hashes), bool)
    for occurrence in range((high - low).max(initial=0)):
        is_aligned[
            hit_positions
            - item_positions[np.minimum(low + occurrence, high - 1)]
            + len(item_hashes)
        ] = True

    match_runs = []
    for shift in np.flatnonzero(is_aligned) - len(item_hashes):
        first = max(shift, 0)
        last = min(shift + len(item_hashes), len(text_hashes))
        match_positions = first + np.flatnonzero(
            text_hashes[first:last] == item_hashes[first - shift : last - shift]
        )
        match_runs += _find_dense_match_runs(
            match_positions, min(MIN_MATCHES, len(item_hashes))
        )
    overlaps, last_covered = [], -1
    for first, last, num_matches in sorted(
        match_runs, key=lambda run: (run[0], -run[1], -run[2])
    ):
        if last > last_covered:
            overlaps.append(
                (*map(int, words.span(first, last)), last - first + 1, num_matches)
            )
            last_covered = last
    return overlaps


def _find_dense_match_runs(
    match_positions: np.ndarray, min_matches: int
) -> list[tuple[int, int, int]]:
    """Return (first, last, count) for each run of overlapping windows with at least `min_matches` matches each."""
    if len(match_positions) < min_matches:
        return []
    window_starts = np.flatnonzero(
        match_positions[min_matches - 1 :]
        - match_positions[: len(match_positions) - min_matches + 1]
        < WINDOW_WORDS
    )
    runs = (
        np.split(
            window_starts, np.flatnonzero(np.diff(window_starts) >= min_matches) + 1
        )
        if len(window_starts)
        else []
    )
    run_bounds = [(int(run[0]), int(run[-1]) + min_matches - 1) for run in runs]
    return [
        (int(match_positions[first]), int(match_positions[last]), last - first + 1)
        for first, last in run_bounds
    ]


def find_benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return (doc_id, item_id, start, end, words, matches) for each document passage that overlaps a benchmark item.

    `documents` has columns (doc_id, text) and `benchmark` has (item_id, text). Matching ignores case and
    punctuation. A passage is a run of overlapping windows with at most three substitutions each. It covers code
    points `start` to `end` (exclusive); `words` is its word count and `matches` is how many of them match the item.
    Items of six to nine words must match in full. Shorter items never match, since they occur in ordinary text by
    chance, and neither do null or empty texts. Duplicate rows count once, and null ids are treated like any other id.
    """
    items = _with_seeds(benchmark, "item_id")
    candidates_df = _with_seeds(
        documents,
        "doc_id",
        _build_bloom_filter(items.select(explode("seeds").alias("seed"))),
    )
    overlaps_df = save_step(_verified(_find_candidate_pairs(candidates_df, items)))
    overlaps_df = lookup_join(
        items.selectExpr("item_id", "digest AS item_digest"),
        overlaps_df,
        ["item_digest"],
        "inner",
    )
    doc_overlaps_df = lookup_join(
        candidates_df.select("doc_id", "digest"), overlaps_df, ["digest"], "inner"
    )
    return doc_overlaps_df.select(
        "doc_id", "item_id", "start", "end", "words", "matches"
    ).distinct()


def _find_candidate_pairs(candidates_df: DataFrame, items: DataFrame) -> DataFrame:
    """Return (digest, item_digest, text, item) for each distinct pair of text and item that share a seed."""
    texts_df = save_step(candidates_df.drop("doc_id").dropDuplicates(["digest"]))
    items = save_step(
        items.drop("item_id")
        .dropDuplicates(["digest"])
        .toDF("item", "seeds", "item_digest")
    )
    seed_col = explode("seeds").alias("seed")
    hits_df = (
        block_join(
            texts_df.select("digest", seed_col),
            items.select("item_digest", seed_col),
            "seed",
        )
        .drop("seed")
        .distinct()
    )
    pairs = lookup_join(hits_df, items.drop("seeds"), ["item_digest"], "inner")
    pairs = lookup_join(pairs, texts_df.drop("seeds"), ["digest"], "inner").select(
        "digest", "item_digest", "text", "item"
    )
    return pairs.repartition(
        get_shuffle_partitions(pairs), xxhash64("digest", "item_digest")
    )


def _verified(pairs: DataFrame) -> DataFrame:
    """Verify the candidate `pairs` and return (digest, item_digest, start, end, words, matches) for each overlap."""
    schema = StructType(
        [
            *pairs.schema[:2],
            *StructType.fromDDL("start long, end long, words long, matches long"),
        ]
    )
    column_names = schema.names

    def verify_batches(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for chunk, texts in chunks(batch):
                overlaps_by_row = map(verify, texts, chunk["item"].to_pylist())
                overlaps = [
                    (i, *overlap)
                    for i, row_overlaps in enumerate(overlaps_by_row)
                    for overlap in row_overlaps
                ]
                row_indices, *columns = (
                    np.array(overlaps, np.int64).reshape(-1, 5).T.copy()
                )
                yield pa.record_batch(
                    [
                        chunk["digest"].take(row_indices),
                        chunk["item_digest"].take(row_indices),
                        *columns,
                    ],
                    column_names,
                )

    return map_batches(pairs, verify_batches, schema)


def flag_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return (doc_id, contaminated, n_items, item_id, matches) for every document, using `find_benchmark_overlaps`.

    `n_items` is the number of items the document overlaps. `item_id` is the item with the most `matches` in a single
    passage, with ties broken by the lowest id. Uncontaminated documents have 0 for both counts and a null `item_id`.
    """
    per_item_df = (
        find_benchmark_overlaps(documents, benchmark)
        .groupBy("doc_id", "item_id")
        .agg(F.max("matches").alias("most"))
    )
    per_doc_df = per_item_df.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.min(struct(-col("most"), "item_id"))["item_id"].alias("item_id"),
        F.max("most").alias("matches"),
    )
    flagged_df = lookup_join(documents.select("doc_id"), per_doc_df, ["doc_id"]).fillna(
        0, ["n_items", "matches"]
    )
    return flagged_df.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "matches",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows of `documents` whose `doc_id` has an overlap with `benchmark`, preserving all columns."""
    contaminated_ids_df = save_step(
        find_benchmark_overlaps(documents, benchmark).select("doc_id").distinct()
    )
    return documents.alias("own").join(
        contaminated_ids_df.alias("found"), expr("own.doc_id <=> found.doc_id"), "anti"
    )
