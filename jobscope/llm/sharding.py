"""Stable shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the document id and the child's
name, divided by its weight, and the lowest score wins (Weil et al., 2006). A child's score is independent of its
siblings, so changing one weight only moves documents between that subtree and its siblings.

Racks may contain spare slots. A document that maps to one is retried, with only that region's cumulative score
increased. Activating a slot, even the first in a new region, therefore only moves documents into that slot.
"""

from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from jobscope.llm.arrays import splitmix64_hash
from jobscope.llm.batches import text_or_empty
from jobscope.llm.numbering import add_shuffled_row_number


@dataclass(frozen=True)
class Node:
    """A region or rack with `children`, or a slot, which is spare unless it has a `shard` number.

    Names must be unique in the tree. The weight must be positive and is relative to the node's siblings.
    """

    name: str
    weight: float = 1.0
    children: tuple["Node", ...] = ()
    shard: int | None = None

    def __post_init__(self):
        if not self.weight > 0:
            raise ValueError(f"{self.name} needs a positive weight")

    def shards(self) -> list[int]:
        """Return the active shards in this node's subtree."""
        node_shards = [] if self.shard is None else [self.shard]
        return node_shards + [
            shard for child in self.children for shard in child.shards()
        ]


def build_uniform_tree(
    num_shards: int, racks_per_region: int = 4, slots_per_rack: int = 4
) -> Node:
    """Build a tree with enough equal-sized regions for `num_shards` equally weighted shards; trailing slots are spare."""
    slots_per_region = racks_per_region * slots_per_rack
    slot_indices = range(-(-num_shards // slots_per_region) * slots_per_region)
    nodes = [
        Node(f"slot {index}", shard=index if index < num_shards else None)
        for index in slot_indices
    ]
    for kind, fanout in (("rack", slots_per_rack), ("region", racks_per_region)):
        nodes = [
            Node(f"{kind} {index}", children=children)
            for index, children in enumerate(batched(nodes, fanout))
        ]
    return Node("root", children=tuple(nodes))


def map_keys_to_shards(keys: np.ndarray, tree: Node) -> np.ndarray:
    """Return the shard for each 64-bit key."""
    regions = [region for region in tree.children if region.shards()]
    hashes = np.tile(splitmix64_hash(keys), (len(regions), 1))
    cumulative_scores = np.array(
        [_rendezvous_score(hashes[0], region) for region in regions]
    )
    shards = np.full(len(keys), -1, np.int32)
    while len(unassigned := np.flatnonzero(shards < 0)):
        selected_region = cumulative_scores[:, unassigned].argmin(axis=0)
        for index, region in enumerate(regions):
            rows = unassigned[selected_region == index]
            shards[rows] = _traverse_tree(hashes[index, rows], region)
            hashes[index, rows] = splitmix64_hash(hashes[index, rows])
            cumulative_scores[index, rows] += _rendezvous_score(
                hashes[index, rows], region
            )
    return shards


def _traverse_tree(hashes: np.ndarray, node: Node) -> np.ndarray:
    """Return the shard each hash maps to under `node`, or -1 for a spare slot."""
    shards = np.full(len(hashes), -1 if node.shard is None else node.shard, np.int32)
    if node.children and len(hashes):
        selected_child = np.argmin(
            [_rendezvous_score(hashes, child) for child in node.children], axis=0
        )
        for index, child in enumerate(node.children):
            shards[selected_child == index] = _traverse_tree(
                hashes[selected_child == index], child
            )
    return shards


def _rendezvous_score(hashes: np.ndarray, node: Node) -> np.ndarray:
    bits = splitmix64_hash(
        hashes ^ np.uint64(xxhash.xxh64_intdigest(node.name.encode()))
    ) >> np.uint64(12)
    return -np.log((bits + 0.5) / 2.0**52) / node.weight


def shard_column(key: Column | str, tree: Node) -> Column:
    """Return a column mapping each value of `key` to its shard in `tree`. Null is hashed like any other key."""
    if not any(region.shards() for region in tree.children):
        raise ValueError("the tree has no shard in service")

    @arrow_udf("int")
    def descend_tree(hashes: pa.Array) -> pa.Array:
        return pa.array(map_keys_to_shards(hashes.to_numpy(), tree))

    return descend_tree(xxhash64(key))


def assign_shards(documents: DataFrame, tree: Node, **payload: Column) -> DataFrame:
    """Return (doc_id, shard, slot) and the `payload` columns for every row of `documents`.

    The shard depends only on the id, so duplicate texts and documents from one source do not cause skew, while
    rows with the same id, including null, share a shard. `slot` is a zero-based row number within the shard, in a
    deterministic pseudorandom order that keeps duplicate rows adjacent.
    """
    payload_cols = [column.alias(name) for name, column in payload.items()]
    sharded_df = documents.select(
        "doc_id", shard_column("doc_id", tree).alias("shard"), *payload_cols
    )
    numbered_df = add_shuffled_row_number(
        sharded_df, "shard", len(tree.shards()), ["doc_id"], "slot"
    )
    return numbered_df.select("doc_id", "shard", "slot", *payload)


def write_shards(documents: DataFrame, tree: Node, path: str) -> None:
    """Write (doc_id, slot, text) to the new directory `path`, partitioned by shard. Null text is written as empty."""
    assigned_df = assign_shards(documents, tree, text=text_or_empty())
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
