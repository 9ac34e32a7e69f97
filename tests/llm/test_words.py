import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from jobscope.llm.arrays import from_binary, to_binary
from jobscope.llm.batches import chunks
from jobscope.llm.spelling import extract_subword_features
from jobscope.llm.words import TokenizedTexts


@given(st.lists(st.text("aAbéÉ1 .\n日本🙂", max_size=30), max_size=6))
def test_tokenization_matches_reference_regex(texts):
    expected = [
        (row, match)
        for row, text in enumerate(texts)
        for match in re.finditer("[aAbéÉ1]+|[日本]", text)
    ]
    tokens = TokenizedTexts(texts)
    token_indices = np.arange(len(tokens.hashes))
    assert list(zip(tokens.owners, *tokens.span(token_indices, token_indices))) == [
        (row, *match.span()) for row, match in expected
    ]
    lowercase_words = [match[0].lower() for _, match in expected]
    assert (
        len(set(zip(lowercase_words, tokens.hashes)))
        == len(set(lowercase_words))
        == len(set(tokens.hashes))
    )


def test_word_hash_and_features_are_independent_of_context():
    def get_hash_and_features(texts: list[str], index: int) -> tuple:
        hashes, word_ids, features = extract_subword_features(
            TokenizedTexts(texts), ngrams=(2, 3), affixes=(3, 6)
        )
        return (
            hashes[word_ids[index]],
            features.take(word_ids[[index]]).buckets.tolist(),
        )

    standalone = get_hash_and_features(["Hello"], 0)
    assert standalone == get_hash_and_features(["a b", "so, HELLO there"], 3)
    assert len(standalone[1]) == 6 + 5 + 4 and standalone[1].count(0) == 2


def test_binary_round_trip_handles_sliced_arrays():
    binary_array = to_binary(np.arange(6, dtype=np.int32), np.array([0, 1, 1, 4, 6]))
    values, offsets = from_binary(
        pa.chunked_array([binary_array[1:3], binary_array[3:]]), np.int32
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3, 4, 5], [0, 0, 3, 5])


def test_chunking_does_not_split_or_drop_texts():
    texts = ["ab", None, "c" * 50, "", "de", "fg"]
    text_chunks = [
        chunk_texts for _, chunk_texts in chunks(pa.table({"text": texts}), size=4)
    ]
    assert len(text_chunks) > 1 and sum(text_chunks, []) == [
        text or "" for text in texts
    ]
