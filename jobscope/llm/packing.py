"""Packing documents into training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into chunks according to the binary representation of its length. Every chunk is its own
sequence, so no sequence crosses a document boundary. Chunks of equal length are batched together to avoid padding.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, make_valid_utf8
from pyspark.sql.types import StructType

from jobscope.llm.arrays import lengths_to_offsets, to_binary
from jobscope.llm.batches import BatchIterator, map_batches, iter_slices, text_or_empty
from jobscope.llm.numbering import add_shuffled_row_number
from jobscope.llm.tokenizing import Encoder, get_fragment_token_bytes
from jobscope.storage import save_step

MAX_LENGTH = 2048
BATCH_TOKENS = 1 << 16

# A sequence id stores the position within the bucket in this many low bits, and log2(length) in the bits above.
_POSITION_BITS = 48
_MAX_BUCKETS = 32
_SLICE_BYTES = 1 << 21


def decompose_lengths(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's document index and length: full chunks first, then the remainder in descending powers of two."""
    chunk_sizes = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // chunk_sizes
    counts[:, 1:] &= 1
    return np.arange(len(doc_lengths)).repeat(counts.sum(axis=1)), np.tile(
        chunk_sizes, len(doc_lengths)
    ).repeat(counts.ravel())


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Return (doc_id, start, length, doc_tokens, ids) for each chunk of each row of `documents` (doc_id, text).

    Each text is tokenized and `eos_token_id` is appended, giving `doc_tokens` tokens that each belong to exactly one
    chunk. A null or empty text yields only `eos_token_id`. Duplicate rows are chunked separately. `ids` holds
    little-endian unsigned 32-bit integers. `tokenizer_path` is read on the driver.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    token_bytes = get_fragment_token_bytes(tokenizer_json)
    chunk_schema = StructType.fromDDL(
        "start long, length long, doc_tokens long, ids binary"
    )
    output_columns = ["doc_id", *chunk_schema.names]

    def tokenize_and_chunk(batches: BatchIterator) -> BatchIterator:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch_slice in (
            batch_slice
            for batch in batches
            for batch_slice in iter_slices(batch, _SLICE_BYTES)
        ):
            encoder = encoder or Encoder(tokenizer_json, token_bytes)
            token_ids, offsets = encoder.encode(batch_slice["text"])
            doc_lengths = np.diff(offsets) + 1
            doc_indices, chunk_lengths = decompose_lengths(doc_lengths, max_length)
            chunk_offsets = lengths_to_offsets(chunk_lengths)
            starts = chunk_offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_indices]
            chunks = to_binary(
                np.insert(token_ids, offsets[1:], eos_token_id), chunk_offsets
            )
            yield pa.record_batch(
                [
                    batch_slice["doc_id"].take(doc_indices),
                    starts,
                    chunk_lengths,
                    doc_lengths[doc_indices],
                    chunks,
                ],
                output_columns,
            )

    texts_df = documents.select(
        "doc_id", make_valid_utf8(text_or_empty()).alias("text")
    )
    return map_batches(
        texts_df,
        tokenize_and_chunk,
        StructType([documents.schema["doc_id"], *chunk_schema]),
    )


def bucket_chunks(chunks_df: DataFrame, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Add `sequence_id`, `offset` and `batch` to `chunks_df` (doc_id, start, length, and any other columns).

    Chunks are bucketed by length and shuffled deterministically within each bucket. `batch` numbers consecutive
    groups of `batch_tokens` tokens in a bucket, so only its last batch can be partial. `sequence_id` is unique and
    sorts by bucket and batch. `offset` is the chunk's position in its sequence: always 0, as it fills the sequence.
    """
    numbered_df = add_shuffled_row_number(
        save_step(chunks_df), "length", _MAX_BUCKETS, ["doc_id", "start"], "_position"
    )
    return numbered_df.withColumns(
        {
            "sequence_id": expr(
                f"shiftleft(bigint(bit_count(length - 1)), {_POSITION_BITS}) + _position"
            ),
            "offset": lit(0).cast("long"),
            "batch": expr(f"_position div greatest({batch_tokens} div length, 1)"),
        }
    ).drop("_position")
