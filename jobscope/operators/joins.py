"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from jobscope.operators.partitioning import get_shuffle_partitions


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join `df` to `lookup` on `keys`, allowing Spark to split skewed partitions of `df`.

    Adaptive query execution broadcasts `lookup` if it is small, and otherwise splits skewed partitions of `df`.
    It skips the split when `lookup` comes directly from an aggregation on the join keys, or when one follows
    the join, because the aggregation shares the join's shuffle. Adding a hash of the first key to the join
    condition forces a dedicated shuffle, so the skew join optimisation is always available.
    """
    lookup_keys = [f"_lookup_{key}" for key in keys]
    condition = [
        xxhash64(col(keys[0]).cast("string"))
        == xxhash64(col(lookup_keys[0]).cast("string"))
    ]
    condition += [
        col(key).eqNullSafe(col(lookup_key))
        for key, lookup_key in zip(keys, lookup_keys)
    ]
    return df.join(
        lookup.withColumnsRenamed(dict(zip(keys, lookup_keys))), condition, how
    ).drop(*lookup_keys)


def block_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_block: int = 1000
) -> DataFrame:
    """Run a salted inner join for many-to-many keys whose output may be far larger than their input.

    On each side, a key's rows are hashed into blocks of about `rows_per_block` rows. Each pair of blocks is a
    separate join key, so the output of a hot key is spread across all tasks. Both inputs are read twice.
    """
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    block_counts = tagged_keys.groupBy(key).agg(
        ceil(count_if("is_left") / rows_per_block).alias("_left_blocks"),
        ceil(count_if(~col("is_left")) / rows_per_block).alias("_right_blocks"),
    )
    block_counts = block_counts.filter("_left_blocks > 0 AND _right_blocks > 0")
    join_keys = [key, "_left_block", "_right_block"]

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = lookup_join(df, block_counts, [key], "inner").select(
            *df.columns,
            pmod(xxhash64(*df.columns), col(f"_{side}_blocks")).alias(f"_{side}_block"),
            explode(sequence(lit(0), col(f"_{other_side}_blocks") - 1)).alias(
                f"_{other_side}_block"
            ),
        )
        # An explicit partition count stops Spark from coalescing partitions based on their small input size.
        return salted.repartition(get_shuffle_partitions(df), *join_keys)

    joined = (
        salt_and_replicate(left, "left", "right")
        .hint("merge")
        .join(salt_and_replicate(right, "right", "left"), join_keys)
    )
    return joined.drop("_left_block", "_right_block")
