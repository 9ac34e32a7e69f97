"""Batch tokenization with caching, so that each distinct word is encoded once.

A byte-level BPE tokenizer never merges whitespace with the preceding visible character, or a comma or period with
the preceding letter. Texts can therefore be split at those points and the fragments encoded independently with
the same result. Other tokenizers fall back to encoding whole texts.
"""

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from jobscope.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_FRAGMENTS_PER_CALL = 128
_MAX_KNOWN_BYTES = 1 << 23
_BATCH_BYTES = 1 << 16


class Encoder:
    """Wraps a tokenizer loaded from the JSON saved by the `tokenizers` library. Adds no special tokens.

    Given `token_bytes` from `get_fragment_token_bytes`, it keeps a bounded cache of fragment token ids across
    calls and evicts the least frequently used (LFU) fragments.
    """

    def __init__(self, tokenizer_json: str, token_bytes: np.ndarray | None):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._token_bytes = token_bytes
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.binary())
        self._uses = np.empty(0, np.float32)
        self._known_ids = np.empty(0, TOKEN_ID_DTYPE)
        self._known_lengths = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets for `texts`, which must be non-null, valid UTF-8."""
        if self._token_bytes is None:
            ids = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(ids), lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        fragments, offsets = _split_into_fragments(texts)
        ids, lengths = self._recall(
            self._learn(fragments.dictionary)[fragments.indices.to_numpy()]
        )
        return ids, lengths_to_offsets(lengths)[offsets]

    def _recall(self, cache_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and token counts of the cached fragments at `cache_indices`."""
        lengths = self._known_lengths[cache_indices]
        return (
            self._known_ids[
                concat_ranges(
                    lengths_to_offsets(self._known_lengths)[cache_indices], lengths
                )
            ],
            lengths,
        )

    def _forget_rarest(self) -> None:
        """Keep the most used fragments that fit in half the cache. Decay their counts so new entries can compete."""
        usage_order = np.argsort(-self._uses, kind="stable")
        within_budget = (
            pc.binary_length(self._known).to_numpy()[usage_order].cumsum()
            <= _MAX_KNOWN_BYTES // 2
        )
        retained_indices = usage_order[within_budget][: len(usage_order) // 2]
        self._known_ids, self._known_lengths = self._recall(retained_indices)
        self._known, self._uses = (
            self._known.take(retained_indices),
            self._uses[retained_indices] / 2,
        )

    def _learn(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `fragments`, encoding and caching any misses."""
        if self._known.nbytes > _MAX_KNOWN_BYTES:
            self._forget_rarest()
        matches = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        ids, offsets = self._encode_apart(cache_misses)
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._uses = np.append(
            self._uses + (matches >= 0), np.ones(len(cache_misses), np.float32)
        )
        self._known_ids = np.append(self._known_ids, ids)
        self._known_lengths = np.append(self._known_lengths, np.diff(offsets))
        return cache_indices

    def _encode_apart(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode fragments, batching those the tokenizer splits anyway. Token byte lengths recover the offsets."""
        data, offsets = from_binary(fragments, np.uint8)
        is_batch_boundary = ~_fragment_start_mask(data)[offsets]
        is_batch_boundary[::_FRAGMENTS_PER_CALL] = True
        encoded_batches = [
            self._ids(str(data[start:end], "utf-8"))
            for start, end in pairwise(offsets[is_batch_boundary])
        ]
        ids = np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *encoded_batches])
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )


def get_fragment_token_bytes(tokenizer_json: str) -> np.ndarray | None:
    """Return the byte length of each token id, or None if the tokenizer cannot encode fragments independently."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and model["type"] == "BPE"
    )
    modifies_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    has_word_markers = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    has_boundary_rules = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    splits_added_token = any(
        _fragment_start_mask(np.frombuffer(token["content"].encode(), np.uint8)).any()
        for token in added_tokens
    )
    if (
        not is_byte_level_bpe
        or modifies_text
        or has_word_markers
        or has_boundary_rules
        or splits_added_token
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)],
        np.int32,
    )


def _fragment_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of fragment starts over every byte and the end position. Omitting a split is always safe."""
    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(2, len(data), _BATCH_BYTES):
        batch = data[start : start + _BATCH_BYTES]
        prev_byte, second_prev_byte = (
            data[start - lag : start - lag + len(batch)] for lag in (1, 2)
        )
        # UTF-8 lead bytes C3 to DF start the characters U+00C0 to U+07FF, none of which is whitespace.
        after_visible = _in_range(prev_byte, b"!~") | _in_range(
            second_prev_byte, b"\xc3\xdf"
        )
        is_whitespace = (batch == ord(" ")) | (batch == ord("\n"))
        is_punctuation = (batch == ord(",")) | (batch == ord("."))
        is_boundary[start : start + len(batch)] = (is_whitespace & after_visible) | (
            is_punctuation & _in_range(prev_byte, b"az")
        )
    return is_boundary


def _in_range(data: np.ndarray, bounds: bytes) -> np.ndarray:
    return (data >= bounds[0]) & (data <= bounds[1])


def _split_into_fragments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded fragments of all texts and each text's offset into them."""
    data, text_offsets = from_binary(texts, np.uint8)
    is_boundary = _fragment_start_mask(data)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, text_offsets
    )
