import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from jobscope.llm import queries
from jobscope.llm.numbering import add_shuffled_row_number
from jobscope.llm.sharding import (
    Node,
    assign_shards,
    build_uniform_tree,
    map_keys_to_shards,
    write_shards,
)
from tests.llm.support import make_documents_df, make_edge_case_documents_df
from tests.support import MULTI_PARTITION_SETTINGS, rows, get_sample_folder, settings

KEYS = np.arange(100_000)


def with_node_weight(node: Node, name: str, weight: float) -> Node:
    children = tuple(with_node_weight(child, name, weight) for child in node.children)
    return replace(
        node, children=children, weight=weight if node.name == name else node.weight
    )


@pytest.mark.parametrize("shards", [1, 4, 16, 40, 47, 48])
def test_adding_shard_keeps_balance_and_moves_keys_only_to_new_shard(shards):
    before = map_keys_to_shards(KEYS, build_uniform_tree(shards))
    after = map_keys_to_shards(KEYS, build_uniform_tree(shards + 1))
    assert set(after[before != after]) == {shards}
    np.testing.assert_allclose(np.bincount(after), len(KEYS) / (shards + 1), rtol=0.1)


@pytest.mark.parametrize(
    ("name", "own", "siblings", "share"),
    [
        ("slot 5", [5], range(4, 8), 1 / 16),
        ("rack 1", range(4, 8), range(16), 1 / 4),
        ("region 0", range(16), range(32), 3 / 4),
    ],
)
def test_increasing_node_weight_moves_keys_only_from_siblings(
    name, own, siblings, share
):
    before = map_keys_to_shards(KEYS, build_uniform_tree(32))
    after = map_keys_to_shards(KEYS, with_node_weight(build_uniform_tree(32), name, 3))
    moved = before != after
    assert set(after[moved]) == set(own) and set(before[moved]) == set(siblings) - set(
        own
    )
    assert np.isin(after, own).mean() == pytest.approx(share, rel=0.05)


def test_skewed_group_gets_contiguous_row_numbers_across_partitions(spark):
    skewed_df = spark.range(9000).withColumn("group", expr("if(id < 8000, 0, id % 3)"))
    with settings(
        spark, MULTI_PARTITION_SETTINGS | {"spark.sql.shuffle.partitions": "16"}
    ):
        numbered_df = add_shuffled_row_number(
            skewed_df, "group", 3, ["id"], "slot"
        ).withColumn("task", spark_partition_id())
        actual = rows(numbered_df, "group", "slot", "id", "task")
    group_sizes = Counter(row[0] for row in actual)
    assert [row[:2] for row in actual] == [
        (group, slot)
        for group in sorted(group_sizes)
        for slot in range(group_sizes[group])
    ]
    assert max(Counter(row[3] for row in actual).values()) < 2000
    assert [row[:3] for row in actual] == rows(
        add_shuffled_row_number(skewed_df, "group", 3, ["id"], "slot"),
        "group",
        "slot",
        "id",
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    write_shards(
        make_edge_case_documents_df(spark),
        build_uniform_tree(3),
        path := str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(path)
    assert rows(written_df, "doc_id", "text") == rows(
        make_edge_case_documents_df(spark).fillna({"text": ""}), "doc_id", "text"
    )
    assert rows(written_df, "doc_id", "shard", "slot") == rows(
        assign_shards(make_edge_case_documents_df(spark), build_uniform_tree(3))
    )
    (shard, slot), duplicate_row = rows(
        written_df.filter("doc_id = 5"), "shard", "slot"
    )
    assert duplicate_row == (shard, slot + 1)


def test_handles_empty_input_and_rejects_empty_tree(spark):
    assert assign_shards(make_documents_df(spark, []), build_uniform_tree(3)).isEmpty()
    with pytest.raises(ValueError, match="no shard"):
        assign_shards(make_documents_df(spark, []), build_uniform_tree(0))


def test_manifest_covers_all_documents(spark):
    folder = get_sample_folder("sf0.01")
    documents = rows(queries.read_table(spark, folder, "documents"), "doc_id", "text")
    manifest_df = queries.build_shard_manifest(spark, folder)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in documents
    ]
    assert rows(manifest_df, "doc_id", "size", "text_crc32") == expected
    assert {
        grown_shard
        for shard, grown_shard in rows(manifest_df, "shard", "grown_shard")
        if grown_shard != shard
    } == {queries.SHARDS}
