"""A date-partitioned Parquet table, so that a late-arriving row only touches nearby partitions."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType


class DatePartitionedTable:
    """A table defined by the DDL string `schema` and partitioned by `date_column`."""

    def __init__(self, spark: SparkSession, path: str, schema: str, date_column: str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._date_column = date_column

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for `dates`."""
        df = (
            self._spark.read.schema(self._schema)
            .parquet(self._path)
            .select(*self._schema.names)
        )
        return (
            df if dates is None else df.filter(col(self._date_column).isin(list(dates)))
        )

    def append(self, df: DataFrame) -> None:
        """Append the rows of `df` to their date partitions."""
        self._write(df, "append")

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in `df`, leaving all others untouched."""
        self._write(df, "overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        # Rebalance so that a small partition is written as one file and a skewed one is split across tasks.
        writer = df.hint("rebalance", self._date_column).write.partitionBy(
            self._date_column
        )
        writer.option("partitionOverwriteMode", "dynamic").mode(mode).parquet(
            self._path
        )


def collect_distinct_dates(df: DataFrame, date_column: Column) -> list[date]:
    """Collect the sorted distinct dates. The result size is bounded by the date range, not the row count."""
    return sorted(value for (value,) in df.select(date_column).distinct().collect())


def shift_dates(dates: Collection[date], day_offsets: range) -> list[date]:
    """Return the sorted distinct dates obtained by adding each of `day_offsets` to each of `dates`."""
    return sorted(
        {day + timedelta(days=offset) for day in dates for offset in day_offsets}
    )
