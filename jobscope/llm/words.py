"""Vectorised tokenisation and word hashing for batches of texts, without creating a Python object per word."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from jobscope.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    splitmix64_hash,
)

CHAR_CLASSES = (
    SPACE,
    NEWLINE,
    LOWER,
    UPPER,
    IDEOGRAPH,
    MARK,
    DIGIT,
    PUNCTUATION,
    SYMBOL,
) = range(9)

LETTER_CLASSES = (LOWER, UPPER, IDEOGRAPH, MARK)
ALPHANUMERIC_CLASSES = (*LETTER_CLASSES, DIGIT)
VISIBLE_CLASSES = (*ALPHANUMERIC_CLASSES, PUNCTUATION, SYMBOL)

# Base for all polynomial hashes. It is odd, so it is invertible modulo 2 ** 64.
HASH_BASE = np.uint64(0xD1342543DE82EF95)

_SPAN_BATCH_SIZE = 1 << 13

# Kana and Han characters. These scripts put no spaces between words, so each character counts as a word.
_IDEOGRAPH_BLOCKS = (
    range(0x3040, 0x3100),
    range(0x3400, 0xA000),
    range(0xF900, 0xFB00),
    range(0x20000, 0x32400),
)


def _classify_char(character: str) -> int:
    if character.isspace():
        return NEWLINE if character == "\n" else SPACE
    if not character.isalpha():
        return {"M": MARK, "N": DIGIT, "P": PUNCTUATION}.get(
            unicodedata.category(character)[0], SYMBOL
        )
    if any(ord(character) in block for block in _IDEOGRAPH_BLOCKS):
        return IDEOGRAPH
    return UPPER if character.isupper() else LOWER


def _classify_and_hash_chars(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's class and case-insensitive hash, looping in Python over distinct characters only."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(
        np.intp
    )
    unique_codes = np.flatnonzero(np.bincount(codes))
    char_classes = np.zeros(unique_codes[-1] + 1, np.uint8)
    char_hashes = np.zeros(unique_codes[-1] + 1, np.uint64)
    char_classes[unique_codes] = [_classify_char(chr(code)) for code in unique_codes]
    char_hashes[unique_codes] = splitmix64_hash(
        np.array([ord(chr(code).lower()[0]) for code in unique_codes])
    )
    return char_classes.take(codes), char_hashes.take(codes)


class TokenizedTexts:
    """A batch of `texts`, concatenated between newlines and split into runs of `word_classes` characters.

    Per character: `kinds` (character class) and `symbols` (case-insensitive hash).
    Per word: `starts` and `ends` (character offsets), `owners` (text index) and `hashes` (case-insensitive).
    Per text: `text_starts` (character offset) and `offsets` (word offset).
    """

    def __init__(
        self, texts: Sequence[str], word_classes: Sequence[int] = ALPHANUMERIC_CLASSES
    ):
        self.kinds, self.symbols = _classify_and_hash_chars("\n".join(["", *texts, ""]))
        is_word_char = np.logical_or.reduce(
            [self.kinds == char_class for char_class in word_classes]
        )
        is_joinable = is_word_char & (self.kinds != IDEOGRAPH)
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        self.starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
        self.ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.owners = offsets_to_row_indices(self.offsets)
        self.hashes = hash_spans(self.symbols, self.starts, self.ends)

    def span(
        self, first_word: np.ndarray, last_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of each inclusive word range, relative to its own text."""
        text_start = self.text_starts[self.owners[first_word]]
        return self.starts[first_word] - text_start, self.ends[last_word] - text_start


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent hash of each span of the 64-bit `values`. `starts` and `ends` must be sorted."""
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPAN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
        offset = starts[batch_start]
        hashes[batch] = _polynomial_hashes(
            values[offset : ends[batch][-1]],
            starts[batch] - offset,
            ends[batch] - offset,
        )
    return hashes


def _polynomial_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    powers = np.full(len(values) + 1, HASH_BASE).cumprod()
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers[:-1], out=prefix_sums[1:])
    prefix_sums.cumsum(out=prefix_sums)
    # Normalise for position: shift each span to the end of the array, then back to index 0 with one modular inverse.
    inverse_power = np.uint64(pow(int(HASH_BASE), -len(values), 1 << 64))
    return splitmix64_hash(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(values) - starts]
        * inverse_power
    )
