"""Merge-on-read upserts on plain Parquet.

Each write adds a versioned commit folder that holds only the changed rows, and readers keep the latest row
for each key. A commit becomes visible once Spark writes its _SUCCESS marker, so partial writes are never
read. Existing files are never overwritten or deleted.
"""

import posixpath
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from jobscope.operators.joins import lookup_join
from jobscope.storage import files

_VERSION = "_version"
_IS_DELETED = "_is_deleted"


class _Commit(NamedTuple):
    """A folder with the changes for versions `first` through `last`. Paths sort by write attempt."""

    first: int
    last: int
    path: str


class KeyedTable:
    """A single-writer table with one row per key. Keys are compared with null-safe equality.

    Versions auto-increment by default. A stream passes its batch id as `version` instead, which makes writes
    idempotent: a batch replayed after a crash reads the previous snapshot, and its first successful attempt
    takes precedence. Once a read would span `max_folders` commits, the most recent ones are compacted into one.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_folders: int = 20
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_folders = max_folders

    def exists(self, before: int | None = None) -> bool:
        """Return whether the table has any commit, counting only versions below `before` if given."""
        return bool(self._current_commits(before))

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just before version `before`.

        `matching` holds a subset of the key columns. It filters the rows by semi join, which also reduces the shuffle.
        """
        commits = self._current_commits(before)
        if not commits:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return (
            self._newest_changes(commits, matching)
            .filter(~col(_IS_DELETED))
            .drop(_VERSION, _IS_DELETED)
        )

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        delete_if: Column | bool = False,
    ) -> DataFrame:
        """Insert or update `rows`, which must have unique keys. Rows that satisfy `delete_if` delete their key.

        Returns `rows` read back from storage, so that reusing them does not trigger recomputation.
        """
        commits = self._current_commits(version)
        if version is None:
            version = commits[-1].last + 1 if commits else 0
        if len(commits) >= self.max_folders:
            self._compact(commits)
        metadata = {
            _IS_DELETED: lit(delete_if).eqNullSafe(True),
            _VERSION: lit(version).cast("long"),
        }
        return self.spark.read.schema(rows.schema).parquet(
            self._write(rows.withColumns(metadata), version, version)
        )

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int | None = None,
        by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Union `rows` with the stored rows that match on the key (or its subset `by`), apply `combine` and upsert."""
        if self.exists(version):
            rows = rows.unionByName(
                self.read(version, matching=rows.select(*(by or self.keys)))
            )
        return self.upsert(combine(rows), version)

    def replace_groups(
        self, rows: DataFrame, by: Sequence[str], version: int | None = None
    ) -> None:
        """Overwrite every group present in `rows`. Groups are defined by `by`, a subset of the key columns."""
        changes_df = rows.withColumn(_IS_DELETED, lit(False))
        if self.exists(version):
            stale_df = self.read(version, matching=rows.select(*by)).select(
                *self.keys, lit(True).alias(_IS_DELETED)
            )
            changes_df = changes_df.unionByName(stale_df, allowMissingColumns=True)
        self.upsert(changes_df, version, delete_if=col(_IS_DELETED))

    def superseded_folders(self) -> list[str]:
        """Return the commit folders that the current snapshot no longer uses, for a retention job to expire."""
        return [
            commit.path
            for commit in sorted(
                set(self._commits()) - set(self._current_commits(None))
            )
        ]

    def _newest_changes(
        self, commits: list[_Commit], matching: DataFrame | None = None
    ) -> DataFrame:
        df = self.spark.read.parquet(*[commit.path for commit in commits])
        if matching is not None:
            df = lookup_join(df, matching.distinct(), matching.columns, "semi")
        if len(commits) == 1:
            return df
        version_window = Window.partitionBy(*self.keys).orderBy(
            desc(_VERSION), _IS_DELETED
        )
        return (
            df.withColumn("_age", row_number().over(version_window))
            .filter("_age = 1")
            .drop("_age")
        )

    def _compact(self, commits: list[_Commit]) -> None:
        """Compact recent commits into one.

        Old commits that span more versions than all later ones combined are skipped, to limit write amplification.
        """
        while (
            len(commits) > 2
            and commits[0].last - commits[0].first > commits[-1].last - commits[1].first
        ):
            commits = commits[1:]
        self._write(self._newest_changes(commits), commits[0].first, commits[-1].last)

    def _write(
        self, changes_df: DataFrame, first_version: int, last_version: int
    ) -> str:
        path_prefix = f"{self.path}/{first_version:010d}-{last_version:010d}"
        attempt = len(files.glob(self.spark, f"{path_prefix}-*"))
        folder = f"{path_prefix}-{attempt:04d}.{uuid.uuid4().hex}"
        changes_df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(folder)
        return folder

    def _commits(self) -> list[_Commit]:
        commits = []
        for marker in files.glob(self.spark, f"{self.path}/[0-9]*-[0-9]*-*/_SUCCESS"):
            folder = posixpath.dirname(marker)
            first_version, last_version, _ = posixpath.basename(folder).split("-")
            commits.append(_Commit(int(first_version), int(last_version), folder))
        return commits

    def _current_commits(self, before: int | None) -> list[_Commit]:
        """Return the minimal list of commits that covers each version exactly once, oldest first."""
        current: list[_Commit] = []
        for commit in sorted(
            self._commits(),
            key=lambda commit: (commit.first, -commit.last, commit.path),
        ):
            if (before is None or commit.last < before) and (
                not current or commit.first > current[-1].last
            ):
                current.append(commit)
        return current
