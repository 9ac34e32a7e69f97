from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jobscope.storage import KeyedTable, new_folder
from jobscope.storage.scratch import get_scratch_root, get_shared_folder
from tests.support import make_df, rows


@pytest.fixture
def counters(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path / "counters"), ["key"], max_folders=3)


def counts(spark, *values):
    return make_df(spark, "key string, n long", values)


def add_up(both):
    return both.groupBy("key").agg(F.sum("n").alias("n"))


def test_upsert_inserts_updates_and_deletes(spark, counters):
    assert not counters.exists()
    counters.upsert(counts(spark, ("a", 1), ("b", 2), (None, 3)))
    counters.upsert(
        counts(spark, ("a", None), ("b", 0), (None, 4), ("c", 5)),
        delete_if=col("n") == 0,
    )
    assert rows(counters.read()) == [(None, 4), ("a", None), ("c", 5)]
    assert rows(counters.read(before=1)) == [(None, 3), ("a", 1), ("b", 2)]


def test_merge_is_idempotent_per_version(spark, counters):
    for version in (0, 0, 1, 1):
        counters.merge(counts(spark, ("a", 1)), add_up, version)
    assert rows(counters.read()) == [("a", 2)]


def test_replay_does_not_overwrite_committed_version(spark, counters):
    for attempt in range(4):
        counters.upsert(counts(spark, ("a", attempt)), version=0)
        assert rows(counters.read()) == [("a", 0)]


def test_read_ignores_uncommitted_write(spark, counters):
    counters.upsert(counts(spark, ("a", 1)))
    uncommitted_folder = Path(counters.path, "0000000001-0000000001-0")
    uncommitted_folder.mkdir()
    (uncommitted_folder / "part-0.parquet").write_text(
        "deliberately corrupt, made up for the test"
    )
    assert rows(counters.read()) == [("a", 1)]
    counters.upsert(counts(spark, ("a", 2)))
    assert rows(counters.read()) == [("a", 2)]


def test_compaction_preserves_rows_and_supersedes_old_folders(spark, counters):
    for version in (0, 1, 2, 3, 3, 4):
        counters.merge(
            counts(spark, ("a", 1), (f"only in {version}", 1)), add_up, version
        )
    superseded = counters.superseded_folders()
    assert len(superseded) >= 3
    for folder in superseded:
        Path(urlparse(folder).path, "_SUCCESS").unlink()
    assert rows(counters.read()) == [
        ("a", 5),
        *[(f"only in {version}", 1) for version in range(5)],
    ]


def test_compaction_skips_older_versions_and_retains_tombstones(spark, counters):
    for version in range(6):
        counters.upsert(
            counts(spark, ("a" if version in (0, 3) else "b", version)),
            delete_if=col("n") == 3,
        )
    version_ranges = {
        tuple(map(int, Path(file).parent.name.split("-")[:2]))
        for file in counters.read().inputFiles()
    }
    assert version_ranges == {(0, 2), (3, 4), (5, 5)}
    assert rows(counters.read()) == [("b", 5)]


def test_replace_groups_deletes_stale_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key", "n"])
    table.replace_groups(counts(spark, ("a", 1), ("a", 2), ("b", 1)), ["key"])
    table.replace_groups(counts(spark, ("a", 1)), ["key"])
    assert rows(table.read()) == [("a", 1), ("b", 1)]


def test_read_raises_when_table_does_not_exist(counters):
    with pytest.raises(FileNotFoundError):
        counters.read()


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_folder(spark, "x")
    second = new_folder(spark, "x")
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())


def mock_cluster_session(conf: dict):
    """Return a mock cluster session whose SparkContext has no checkpoint directory set yet."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_root_requires_shared_folder_on_cluster():
    assert (
        get_scratch_root(mock_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(
            mock_cluster_session(
                {"spark.sql.warehouse.dir": "file:/home/ana/warehouse"}
            )
        )


def test_shared_folder_falls_back_to_warehouse_dir():
    assert (
        get_shared_folder(
            mock_cluster_session({"spark.sql.warehouse.dir": "hdfs:///w/"})
        )
        == "hdfs:///w/jobscope-scratch"
    )
    local_session = mock_cluster_session({"spark.sql.warehouse.dir": "file:/w"})
    local_session.sparkContext.master = "local[2]"
    assert get_shared_folder(local_session) == "file:/w/jobscope-scratch"
