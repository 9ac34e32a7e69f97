"""Top-1 and top-N row selection per key. Rows are pruned before each key is shuffled to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    rank,
    row_number,
    spark_partition_id,
    struct,
)

from jobscope.operators.partitioning import get_shuffle_partitions

_SMALL_LIMIT_THRESHOLD = 100


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Return the keys and `columns` of the maximum row per key, comparing `columns` in order with nulls lowest.

    Every returned column is part of the comparison, so ties cannot make the result depend on row order.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Return the minimum row per key, using the same ordering as `max_row_per_key`."""
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(*columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int | Column,
    rank_col: str,
    ties: bool = False,
) -> DataFrame:
    """Return the top `limit` rows per key by `order_by`, ranked from 1 in the new column `rank_col`.

    `limit` may be a column that is constant within a key. Spark pushes a literal limit down to each input
    task, which is enough to handle a hot key if the limit is small. Otherwise each key is first salted into
    buckets that are pruned separately. The salt is based on the input partition, since finer buckets would be
    too small to prune many rows. With `ties`, rows that are equal under `order_by` get the same rank.
    """

    def filter_top_n(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank_expr = (rank() if ties else row_number()).over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, rank_expr).filter(col(rank_col) <= limit)

    if isinstance(limit, Column) or limit > _SMALL_LIMIT_THRESHOLD:
        salt = pmod(spark_partition_id(), lit(4 * get_shuffle_partitions(df)))
        df = filter_top_n(df.withColumn("_share", salt), *keys, "_share").drop("_share")
    return filter_top_n(df, *keys).withColumn(rank_col, col(rank_col).cast("long"))
