"""Near-duplicate detection by weighted MinHash over TF-IDF shingles.

Two texts are linked if their MinHash signatures match in an LSH band and their exact weighted Jaccard similarity
reaches the threshold. A cluster is a connected component of these edges.

Candidate pairs are never materialized. The text with the lowest rarity in each LSH bucket is its hub, and all
buckets with the same hub form a neighbourhood, which is split into tiles of bounded size. The first pass clusters
each tile together with the hub, which merges nearly all of a large duplicate group in linear time. The second pass
compares only the texts not yet connected to their hub with the rest of their neighbourhood, so no edge is missed.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import StructType

from jobscope.llm.arrays import (
    find_sorted_indices,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
)
from jobscope.llm.batches import BatchIterator, map_batches, text_digest, text_or_empty
from jobscope.llm.tf_idf import BLOCK_BYTES, build_shingle_vectors
from jobscope.llm.weighted_minhash import WeightedMinHasher
from jobscope.operators.graph import connected_components
from jobscope.operators.joins import lookup_join
from jobscope.operators.partitioning import get_shuffle_partitions
from jobscope.storage import save_step

TILE_BYTES = 1 << 22

# Weights are 32-bit floats, so a similarity within this tolerance of the threshold counts as a match.
_ROUNDING_TOLERANCE = 1e-6
# Minimum size counted for each text, which bounds the number of comparisons in a tile.
_MIN_TEXT_BYTES = 1 << 13


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    bands: int = 25,
    band_rows: int = 5,
    block_bytes: int = BLOCK_BYTES,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return (doc_id, class_id, class_size) for every row of `documents` (doc_id, text).

    `class_id` is the smallest id in the cluster, and `class_size` is its row count. Word comparison ignores case
    and punctuation, and a text shorter than `shingle_words` is a single shingle. Identical texts always share a
    cluster, so repeated rows count as duplicates. Texts without words only match exactly; null is treated as empty.

    Term frequency is log-scaled, and IDF at most doubles a shingle's weight. Pairs with a similarity of 8 / 9
    before IDF weighting therefore reach the default threshold in any corpus, and those below 2 / 3 never do.

    A pair with similarity s shares a band with probability 1 - (1 - s ** band_rows) ** bands: by default 0.99995
    at 0.8. `block_bytes` and `tile_bytes` limit the data a task processes at once and do not affect the result.
    """
    texts_df = documents.select(
        "doc_id", text_digest().alias("text_key"), text_or_empty()
    )
    doc_keys_df = save_step(
        texts_df.select("doc_id", "text_key", octet_length("text").alias("bytes"))
    )
    num_docs, total_bytes = doc_keys_df.agg(count("*"), F.sum("bytes")).first()

    # A text's similarity to any other is at most the fraction of its weight on shingles shared with other texts.
    vectors_df = build_shingle_vectors(
        texts_df,
        num_docs,
        total_bytes or 0,
        shingle_words,
        threshold - _ROUNDING_TOLERANCE,
        block_bytes,
    )
    signatures_df = save_step(
        _with_band_keys(
            save_step(vectors_df).dropDuplicates(["text_key"]),
            WeightedMinHasher(bands, band_rows),
        )
    )
    components_df = connected_components(
        _build_similarity_edges(signatures_df, threshold, tile_bytes)
    ).toDF("text_key", "component")

    labelled_df = lookup_join(doc_keys_df, components_df, ["text_key"])
    labelled_df = labelled_df.select(
        "doc_id", coalesce("component", "text_key").alias("component")
    )
    clusters_df = labelled_df.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("class_size")
    )
    return lookup_join(labelled_df, clusters_df, ["component"], "inner").drop(
        "component"
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, **options: int
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from `cluster_near_duplicates`, with all its columns.

    Rows with a null id cannot represent a cluster and are dropped.
    """
    canonical_ids_df = (
        cluster_near_duplicates(documents, threshold, **options)
        .filter("doc_id = class_id")
        .select("doc_id")
    )
    canonical_df = documents.alias("own").join(
        save_step(canonical_ids_df).alias("kept"),
        expr("own.doc_id = kept.doc_id"),
        "semi",
    )
    return canonical_df.dropDuplicates(["doc_id"])


def _with_band_keys(vectors_df: DataFrame, hasher: WeightedMinHasher) -> DataFrame:
    """Add the LSH band keys (`bands`) and the size each vector takes up in a tile (`bytes`)."""

    def append_band_keys(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            shingles, offsets = from_binary(batch["shingles"], np.uint64)
            weights, _ = from_binary(batch["weights"], np.float32)
            # Represent the weight unique to a text as one extra feature, identified by its text key.
            unique_features = zip(
                from_binary(batch["text_key"], np.uint64)[0][::2],
                batch["own_weight"].to_numpy(),
            )
            band_keys = [
                hasher.band_keys(
                    np.append(shingles[start:end], feature),
                    np.append(weights[start:end], np.float32(max(weight, 1e-30))),
                )
                for (start, end), (feature, weight) in zip(
                    pairwise(offsets), unique_features
                )
            ]
            yield batch.append_column(
                "bands", pa.array(band_keys, pa.list_(pa.int64()))
            )

    signatures_df = map_batches(
        vectors_df,
        append_band_keys,
        StructType([*vectors_df.schema, *StructType.fromDDL("bands array<long>")]),
    )
    return signatures_df.withColumn(
        "bytes", greatest(length("shingles") + length("weights"), lit(_MIN_TEXT_BYTES))
    )


def _build_similarity_edges(
    signatures_df: DataFrame, threshold: float, tile_bytes: int
) -> DataFrame:
    """Return (src, dst) edges between text keys with the same connected components as the full similarity graph."""
    buckets_df = signatures_df.select(
        "text_key", "rarity", "bytes", explode("bands").alias("band")
    )
    hubs_df = buckets_df.groupBy("band").agg(
        F.min(struct("rarity", "text_key"))["text_key"].alias("hub"),
        count("*").alias("size"),
    )
    neighbours_df = lookup_join(
        buckets_df, hubs_df.filter("size > 1"), ["band"], "inner"
    )
    neighbours_df = save_step(
        neighbours_df.select(
            "hub", "text_key", "bytes", col("text_key").alias("root")
        ).distinct()
    )

    clustered_df = save_step(
        _cluster_within_tiles(
            neighbours_df,
            col("text_key") == col("hub"),
            signatures_df,
            threshold,
            tile_bytes,
        )
    )
    multi_tile_df = clustered_df.filter("is_split").drop("is_split")
    is_unmatched = col("root") != col("hub")
    if not multi_tile_df.filter(is_unmatched).isEmpty():
        clustered_df = clustered_df.union(
            _cluster_within_tiles(
                multi_tile_df, is_unmatched, signatures_df, threshold, tile_bytes
            )
        )
    return (
        clustered_df.filter("text_key != root")
        .select("text_key", "root")
        .toDF("src", "dst")
        .distinct()
    )


def _cluster_within_tiles(
    members_df: DataFrame,
    is_probe: Column,
    signatures_df: DataFrame,
    threshold: float,
    tile_bytes: int,
) -> DataFrame:
    """Return `members_df` (hub, text_key, bytes, root) with updated roots, one row per member and tile.

    `is_split` marks neighbourhoods that span several tiles. The tiles form a grid: members matching `is_probe` are
    hashed to its rows and all members to its columns, so every probe shares a tile with every member.
    """
    grid_df = members_df.groupBy("hub").agg(
        ceil(F.sum(when(is_probe, col("bytes"))) / tile_bytes).alias("rows"),
        ceil(F.sum("bytes") / tile_bytes).alias("columns"),
    )
    column_tiles_sql = "transform(sequence(0, rows - 1), row -> row * columns + pmod(xxhash64(text_key), columns))"
    row_tiles_sql = "transform(sequence(0, columns - 1), col -> pmod(xxhash64(hub, text_key), rows) * columns + col)"
    probe_tiles = when(
        is_probe, array_union(expr(column_tiles_sql), expr(row_tiles_sql))
    )
    tiled_df = lookup_join(
        members_df, grid_df.filter("rows > 0"), ["hub"], "inner"
    ).select(
        *members_df.columns,
        (col("columns") > 1).alias("is_split"),
        explode(probe_tiles.otherwise(expr(column_tiles_sql))).alias("tile"),
    )
    schema = tiled_df.drop("tile").schema
    output_columns = schema.names
    return (
        lookup_join(
            tiled_df, signatures_df.drop("rarity", "bytes"), ["text_key"], "inner"
        )
        .repartition(get_shuffle_partitions(members_df), "hub", "tile")
        .groupBy("hub", "tile")
        .applyInArrow(
            lambda tile: _cluster_tile(tile, threshold - _ROUNDING_TOLERANCE).select(
                output_columns
            ),
            schema.toNullable(),
        )
    )


def _cluster_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Merge the roots of similar texts, starting with the hub and skipping pairs that are already connected."""
    shingles, offsets = from_binary(tile["shingles"], np.uint64)
    weights = from_binary(tile["weights"], np.float32)[0].astype(np.float64)
    shared_weights = np.add.reduceat(weights, offsets[:-1])
    lengths = np.diff(offsets)
    total_weights = shared_weights + tile["own_weight"].to_numpy()
    bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), -1)
    roots = pa.concat_arrays(
        [tile["hub"].chunk(0)[:1], *tile["root"].chunks]
    ).dictionary_encode()
    labels = roots.indices.to_numpy()[1:].copy()

    def meets_threshold(
        intersection: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return intersection >= threshold * (
            total_weights[row] + total_weights[candidates] - intersection
        )

    order = np.argsort(labels, kind="stable")
    for num_visited, row in enumerate(order[:-1], 1):
        candidates = order[num_visited:]
        candidates = candidates[labels[candidates] != labels[row]]
        candidates = candidates[
            meets_threshold(
                np.minimum(shared_weights[row], shared_weights[candidates]),
                row,
                candidates,
            )
        ]
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if len(candidates):
            row_slice = slice(offsets[row], offsets[row + 1])
            candidate_indices = concat_ranges(offsets[candidates], lengths[candidates])
            min_weights = np.minimum(
                np.append(weights[row_slice], 0)[
                    find_sorted_indices(
                        shingles[row_slice], shingles[candidate_indices]
                    )
                ],
                weights[candidate_indices],
            )
            intersection = np.add.reduceat(
                min_weights, lengths_to_offsets(lengths[candidates])[:-1]
            )
            labels_to_merge = labels[
                [row, *candidates[meets_threshold(intersection, row, candidates)]]
            ]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return tile.set_column(
        tile.schema.get_field_index("root"), "root", roots.dictionary.take(labels)
    )
