"""Control partitioning and recomputation for stages that are expensive relative to their input size."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, xxhash64


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(df: DataFrame, key: str) -> DataFrame:
    """Repartition `df` across all shuffle partitions by a unique `key`, regardless of its size.

    Partitioning by a hash of the key stops Spark from eliminating the shuffle as redundant with an earlier one,
    whose small partitions it would have coalesced.
    """
    return df.repartition(get_shuffle_partitions(df), xxhash64(key))


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive `columns` through a generator expression so that Spark does not recompute them at each use."""
    return df.select(
        "*",
        inline(array(struct(*[expr.alias(name) for name, expr in columns.items()]))),
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame with a flat schema, without shuffling every copy of a frequent row to one task.

    Spark partially deduplicates batch data before the shuffle, but deduplicates a stream only after it. For
    streams, each Arrow batch is therefore deduplicated first, which requires no state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).distinct()
