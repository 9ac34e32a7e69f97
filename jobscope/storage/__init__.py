"""Storage layer: scratch space on shared storage, and keyed or date-partitioned Parquet tables."""

from jobscope.storage.keyed_table import KeyedTable
from jobscope.storage.scratch import materialize, new_folder, save_step

__all__ = ["KeyedTable", "materialize", "new_folder", "save_step"]
