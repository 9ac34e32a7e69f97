"""Data-quality profile of the input tables: missing values and duplicate rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType

from jobscope.sources.schemas import iter_leaf_columns


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and leaf column, with its row, duplicate, null and empty-value counts."""
    return reduce(
        DataFrame.unionByName, [_profile_table(name, df) for name, df in tables.items()]
    )


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    # Group identical rows first so that one scan yields both the duplicate count and the per-column counts.
    counts_df = df.groupBy(*[_column_from_path((name,)) for name in df.columns]).agg(
        count("*").alias("_copies")
    )
    column_stats = [
        struct(
            lit(".".join(path)).alias("column_name"),
            _count_rows_where(_column_from_path(path).isNull()).alias("null_count"),
            _count_rows_where(_is_empty(_column_from_path(path), data_type)).alias(
                "empty_count"
            ),
        )
        for path, data_type in iter_leaf_columns(df.schema)
    ]
    row_count = _count_rows_where(lit(True))
    totals_df = counts_df.agg(
        row_count.alias("row_count"),
        (row_count - count("*")).alias("repeated_rows"),
        array(*column_stats).alias("columns"),
    )
    return totals_df.select(
        lit(table).alias("table_name"), "*", inline("columns")
    ).select(
        "table_name",
        "column_name",
        "row_count",
        "repeated_rows",
        "null_count",
        "empty_count",
    )


def _column_from_path(path: tuple[str, ...]) -> Column:
    return col(".".join("`" + part.replace("`", "``") + "`" for part in path))


def _count_rows_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("_copies"))), lit(0))


def _is_empty(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return column == ""
    if isinstance(data_type, ArrayType):
        return array_size(column) == 0
    return lit(False)
