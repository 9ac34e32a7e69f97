"""Backfill helpers that split a stored table into sequential loads, so no single load has to hold the full history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx


def assign_load_number(df: DataFrame, order_col: str, num_loads: int) -> Column:
    """Assign each row to one of `num_loads` roughly equal loads, in ascending order of the non-null `order_col`."""
    if num_loads < 1:
        raise ValueError(f"count must be at least 1, got {num_loads}")
    quantiles = percentile_approx(
        order_col, [(i + 1) / num_loads for i in range(num_loads)], 100
    )
    # Collect as strings so timestamps round-trip through Python without time zone conversion.
    upper_bounds = df.agg(quantiles.cast("array<string>")).first()[0] or []
    data_type = df.schema[order_col].dataType
    return sum(
        (
            (col(order_col) > lit(bound).cast(data_type)).cast("int")
            for bound in upper_bounds[:-1]
        ),
        lit(0),
    )


def split_into_loads(df: DataFrame, order_col: str, num_loads: int) -> list[DataFrame]:
    """Split `df` into `num_loads` DataFrames. Every row belongs to exactly one."""
    load_number = assign_load_number(df, order_col, num_loads)
    return [df.filter(load_number == i) for i in range(num_loads)]
