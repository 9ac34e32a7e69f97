"""Helpers for running vectorized code over whole texts in size-bounded chunks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, left, lit, sha2, unhex
from pyspark.sql.types import StructType

from jobscope.llm.arrays import lengths_to_offsets
from jobscope.session import set_conf_defaults

ArrowData = pa.RecordBatch | pa.Table
BatchIterator = Iterator[pa.RecordBatch]

# Task memory scales with this value plus the longest text, regardless of partition size.
CHUNK_BYTES = 1 << 18

# Spark's default is 64 MB, and both the JVM and Python hold several copies of a batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_digest() -> Column:
    """Return a collision-resistant 16-byte digest of `text_or_empty`."""
    return unhex(left(sha2(text_or_empty(), 256), lit(32)))


def map_batches(
    df: DataFrame, func: Callable[[BatchIterator], BatchIterator], schema: StructType
) -> DataFrame:
    """Apply `mapInArrow` to large rows, setting a small Arrow batch size unless the session already configures one."""
    set_conf_defaults(df.sparkSession, _SMALL_BATCH_CONF)
    return df.mapInArrow(func, schema)


def iter_slices(batch: ArrowData, size: int) -> Iterator[ArrowData]:
    """Yield slices of `batch` with about `size` bytes in the `text` column. Texts are never split."""
    slice_ids = (
        lengths_to_offsets(pc.binary_length(batch["text"]).fill_null(0).to_numpy())[:-1]
        // size
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(slice_ids)]
    ):
        yield batch.slice(start, end - start)


def chunks(
    batch: ArrowData, size: int = CHUNK_BYTES
) -> Iterator[tuple[ArrowData, list[str]]]:
    """Yield each slice from `iter_slices` with its decoded texts. Nulls become empty and invalid UTF-8 is replaced."""
    for chunk in iter_slices(batch, size):
        yield chunk, [
            (text or b"").decode(errors="replace")
            for text in chunk["text"].cast(pa.binary()).to_pylist()
        ]


def map_texts(
    df: DataFrame,
    func: Callable[[list[str]], Sequence[pa.Array | np.ndarray]],
    output_ddl: str,
    key_col: str = "doc_id",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of texts, returning `key_col` and the columns in `output_ddl` for every row."""
    schema = StructType([df.schema[key_col], *StructType.fromDDL(output_ddl)])
    column_names = schema.names

    def process_batches(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for chunk, texts in chunks(batch, chunk_bytes):
                yield pa.record_batch([chunk[key_col], *func(texts)], column_names)

    return map_batches(df.select(key_col, text_or_empty()), process_batches, schema)


def filter_texts(
    df: DataFrame, predicate: Callable[[list[str]], np.ndarray]
) -> DataFrame:
    """Keep the rows whose text satisfies `predicate`. Preserves all columns and does not shuffle."""

    def filter_batches(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for chunk, texts in chunks(batch):
                yield chunk.filter(predicate(texts))

    return map_batches(df, filter_batches, df.schema)
