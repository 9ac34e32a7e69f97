"""Gapless row numbers within a few very large groups, in one shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, shiftright, xxhash64

from jobscope.operators.joins import lookup_join
from jobscope.operators.partitioning import get_shuffle_partitions

_MAX_BROADCAST_CELLS = 2_000_000


def add_shuffled_row_number(
    df: DataFrame,
    group_col: str,
    max_groups: int,
    key_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, a zero-based row number within each `group_col` value, ordered by a hash of `key_cols`.

    `max_groups` is an upper bound on the number of groups. Each group is split into cells by the leading hash bits,
    and rows are numbered within their cell, then offset by the row count of the preceding cells. No task holds a
    whole group, and the numbers do not depend on the partitioning. `df` is scanned twice, once for only
    `group_col` and `key_cols`.
    """
    cell_bits = get_shuffle_partitions(df).bit_length() + 1
    cell_cols = [group_col, "_cell"]
    bucketed_df = df.withColumn(
        "_cell", shiftright(xxhash64(*key_cols), 64 - cell_bits)
    )
    cell_offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_cell")
    ) - col("count")
    offsets_df = (
        bucketed_df.groupBy(*cell_cols)
        .count()
        .select(*cell_cols, cell_offset.alias("_earlier"))
    )
    if max_groups << cell_bits <= _MAX_BROADCAST_CELLS:
        offsets_df = broadcast(offsets_df)
    cell_row_number = row_number().over(
        Window.partitionBy(*cell_cols).orderBy(xxhash64(*key_cols), *key_cols)
    )
    numbered_df = lookup_join(
        bucketed_df.withColumn(output_col, cell_row_number),
        offsets_df,
        cell_cols,
        "inner",
    )
    return numbered_df.withColumn(
        output_col, col("_earlier") + col(output_col) - 1
    ).drop("_cell", "_earlier")
