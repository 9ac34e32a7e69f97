"""Hashed character n-gram and affix features of words, used as sparse model inputs."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np

from jobscope.llm.arrays import lengths_to_offsets, concat_ranges
from jobscope.llm.words import HASH_BASE, TokenizedTexts

_BUCKET_BITS = 17
NUM_BUCKETS = 1 << _BUCKET_BITS

_WORD_BOUNDARY = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class Spellings:
    """Hash `buckets` of each word's subword features. Every word has at least one feature."""

    buckets: np.ndarray
    offsets: np.ndarray

    def take(self, word_indices: np.ndarray) -> "Spellings":
        lengths = self.offsets[word_indices + 1] - self.offsets[word_indices]
        return Spellings(
            self.buckets[concat_ranges(self.offsets[word_indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def embed(self, table: np.ndarray) -> np.ndarray:
        """Sum each word's feature embeddings from a [dimension, bucket] `table` into a [word, dimension] array."""
        return np.stack(
            [
                np.add.reduceat(row.take(self.buckets), self.offsets[:-1])
                for row in table
            ],
            axis=1,
        )

    def table_gradient(self, output_grad: np.ndarray) -> np.ndarray:
        """Backpropagate the gradient of the `embed` output to the embedding table."""
        lengths = np.diff(self.offsets)
        return np.array(
            [
                np.bincount(self.buckets, row.repeat(lengths), NUM_BUCKETS)
                for row in output_grad.T
            ],
            np.float32,
        )


def extract_subword_features(
    words: TokenizedTexts, ngrams: Collection[int], affixes: Collection[int]
) -> tuple[np.ndarray, np.ndarray, Spellings]:
    """Return the sorted distinct word hashes, each word's index into them, and the distinct words' features.

    Features are all n-grams of the sizes in `ngrams`, including a boundary marker at each end of the word, plus
    the prefix and suffix of each length in `affixes`. Affixes longer than the word map to bucket 0.
    """
    hashes, word_ids = np.unique(words.hashes, return_inverse=True)
    representatives = np.empty(len(hashes), np.intp)
    representatives[word_ids] = np.arange(len(word_ids))
    lengths = words.ends[representatives] - words.starts[representatives] + 2
    symbol_offsets = lengths_to_offsets(lengths)
    first = symbol_offsets[:-1]
    last = symbol_offsets[1:] - 1
    symbols = words.symbols[concat_ranges(words.starts[representatives] - 1, lengths)]
    symbols[first] = symbols[last] = _WORD_BOUNDARY

    offsets = lengths_to_offsets(
        sum(np.maximum(lengths - size + 1, 0) for size in ngrams) + 2 * len(affixes)
    )
    buckets = np.empty(offsets[-1], np.intp)
    write_positions = offsets[:-1].copy()
    ngram_hashes = np.zeros(len(symbols), np.uint64)
    for size in range(1, max(*ngrams, max(affixes) + 1) + 1):
        ngram_hashes = (ngram_hashes + np.roll(symbols, 1 - size)) * HASH_BASE
        ngram_buckets = (ngram_hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
        if size in ngrams:
            counts = np.maximum(lengths - size + 1, 0)
            buckets[concat_ranges(write_positions, counts)] = ngram_buckets[
                concat_ranges(first, counts)
            ]
            write_positions += counts
        if size - 1 in affixes:
            for start in (first, last + 1 - size):
                buckets[write_positions] = np.where(
                    lengths > size, ngram_buckets.take(start, mode="clip"), 0
                )
                write_positions += 1
    return hashes, word_ids, Spellings(buckets, offsets)
