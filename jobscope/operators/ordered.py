"""Skew-resistant running aggregates, row numbers and as-of joins.

A window partitioned by key sorts each key in a single task, and one job or thread may account for a third of a
table. These operators instead range-partition the rows into evenly sized partitions (slices), so a hot key spans
many of them. The window runs within each slice, and each key's carryover from earlier slices is then merged in
from a small table of per-slice aggregates.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    spark_partition_id,
    struct,
    when,
)

from jobscope.storage import materialize

_GLOBAL_KEY = "_all"

# `monotonically_increasing_id` stores the row position in this many low bits, and the partition id above them.
_POSITION_BITS = 33


class _RunningAggregate(NamedTuple):
    """An aggregate defined by its window function, its per-slice aggregation and its merge with the carryover."""

    running: Callable[[Column], Column]
    of_slice: Callable[[Column], Column]
    continued: Callable[[Column, Column], Column]


_SUM = _RunningAggregate(
    F.sum,
    F.sum,
    lambda current, carryover: coalesce(current + carryover, current, carryover),
)
_MIN = _RunningAggregate(F.min, F.min, F.least)
_LAST_NON_NULL = _RunningAggregate(
    lambda value: last(value, ignorenulls=True),
    lambda value: max_by(value, when(value.isNotNull(), col("_position"))),
    coalesce,
)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    least: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add columns that aggregate the *strictly preceding* rows per key, or across the table if `keys` is empty.

    Each entry of `sums` adds the sum of an integer expression over those rows, or 0 if there are none.
    Entries of `least` and `latest` add the minimum and the last non-null value of an expression, or null if none.
    """
    specs = [(_SUM, sums or {}), (_MIN, least or {}), (_LAST_NON_NULL, latest or {})]
    input_cols = {name: expr for _, exprs in specs for name, expr in exprs.items()}
    aggregates = {name: agg for agg, exprs in specs for name in exprs}
    if not keys:
        keys = [_GLOBAL_KEY]
        input_cols = input_cols | {_GLOBAL_KEY: lit(0)}

    sorted_df = _range_partition_and_sort(
        df.withColumns(input_cols), [*keys, *order_by]
    )
    window_cols = _aggregate_preceding_rows(aggregates, [*keys, "_slice"], "_position")
    num_slices = sorted_df.rdd.getNumPartitions()
    if num_slices <= 1:
        result = sorted_df.withColumns(window_cols)
    else:
        carryover = broadcast(_compute_slice_carryover(sorted_df, keys, aggregates))
        result = (
            sorted_df.repartitionById(num_slices, "_slice")
            .withColumns(window_cols)
            .join(carryover, struct("_slice", *keys) == col("_into"), "left")
            .withColumns(
                {
                    name: agg.continued(col(name), col(f"_carry.{name}"))
                    for name, agg in aggregates.items()
                }
            )
        )
    return result.select(*df.columns, *aggregates).fillna(0, list(sums or ()))


def _aggregate_preceding_rows(
    aggregates: Mapping[str, _RunningAggregate],
    partition_by: Sequence[str],
    order_by: str,
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: agg.running(col(name)).over(window) for name, agg in aggregates.items()
    }


def _compute_slice_carryover(
    sorted_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, _RunningAggregate],
) -> DataFrame:
    """Return the aggregates over all earlier slices for each key that continues into a later slice.

    Only a slice's first key can have started in an earlier slice, so there is at most one row per slice regardless
    of data size. This makes both those keys and the result safe to broadcast.
    """
    slice_aggs = [
        agg.of_slice(col(name)).alias(name) for name, agg in aggregates.items()
    ]
    is_continued = row_number().over(Window.partitionBy(*keys).orderBy("_slice")) > 1
    if keys != [_GLOBAL_KEY]:
        is_first = col("_position") == shiftleft(
            col("_slice").cast("long"), _POSITION_BITS
        )
        first_keys = sorted_df.filter(is_first).select(struct(*keys).alias("_first"))
        sorted_df = sorted_df.join(
            broadcast(first_keys), struct(*keys) == col("_first"), "semi"
        )
    return (
        sorted_df.groupBy(*keys, "_slice")
        .agg(*slice_aggs)
        .withColumns(
            _aggregate_preceding_rows(aggregates, keys, "_slice")
            | {"_is_continued": is_continued}
        )
        .filter("_is_continued")
        .select(
            struct("_slice", *keys).alias("_into"), struct(*aggregates).alias("_carry")
        )
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the 1-based row number within each key."""
    return with_running_aggregates(
        df, keys, order_by, sums={output_col: lit(1)}
    ).withColumn(output_col, col(output_col) + 1)


def as_of_join(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Join each row to the latest version of its key whose `since` is at or before the row's `at`.

    `versions` must be unique on the keys and `since`. Unmatched rows get nulls. Both sides are unioned
    into one ordered sequence, so a row never fans out to multiple versions.
    """
    version = struct(*[name for name in versions.columns if name not in keys])
    combined = df.select("*", col(at).alias("_time")).unionByName(
        versions.select(*keys, col(since).alias("_time"), version.alias("_version")),
        allowMissingColumns=True,
    )
    is_left_row = col("_version").isNull()
    matched = with_running_aggregates(
        combined, keys, ["_time", is_left_row], latest={"_in_force": col("_version")}
    )
    return matched.filter(is_left_row).select(*df.columns, "_in_force.*")


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort `df` globally, adding the partition id as `_slice` and a monotonically increasing `_position`."""
    # Break ties by input partition id so that even a large group of identical rows is split.
    partitioned = (
        df.withColumn("_input", spark_partition_id())
        .repartitionByRange(*order_by, "_input")
        .drop("_input")
    )
    indexed = partitioned.sortWithinPartitions(*order_by).withColumns(
        {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
    )
    # Range boundaries come from random sampling, so materialise to give every consumer the same partitioning.
    return materialize(indexed)
