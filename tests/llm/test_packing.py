import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobscope.llm import queries, tokenizing
from jobscope.llm.packing import decompose_lengths, bucket_chunks, chunk_documents
from jobscope.llm.tokenizing import Encoder, get_fragment_token_bytes
from tests.llm.support import make_documents_df, make_edge_case_documents_df, prose
from tests.support import get_env_or_skip, rows, get_sample_folder

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "\N{EM SPACE}",
    "\x1c",
    "a",
    "the",
    "é",
    "日",
    "'s",
    "'",
    "1",
    ".",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(get_env_or_skip("TOKENIZER_DIR"), name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


def test_fragment_encoding_matches_full_text_encoding(tokenizer, monkeypatch):
    tokenizer_json = Path(get_tokenizer_path()).read_text(encoding="utf-8")
    encoder = Encoder(
        tokenizer_json, token_bytes := get_fragment_token_bytes(tokenizer_json)
    )
    assert token_bytes is not None
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_BYTES", 5000)

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_token_ids.tolist()
            for doc_token_ids in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_token_ids_match()


def test_cache_keeps_frequent_words_and_evicts_rare_words(tokenizer, monkeypatch):
    tokenizer_json = Path(get_tokenizer_path()).read_text(encoding="utf-8")
    tokenized_texts = []
    encoder = Encoder(tokenizer_json, get_fragment_token_bytes(tokenizer_json))
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_BYTES", 500)
    monkeypatch.setattr(
        encoder,
        "_ids",
        lambda text: tokenized_texts.append(text) or Encoder._ids(encoder, text),
    )
    for i in [*range(100, 200), 150]:
        text = f" rare{i} other{i} common"
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
    cache_misses = Counter("".join(tokenized_texts).split())
    assert (cache_misses["common"], cache_misses["rare150"]) == (1, 2)


def test_decomposes_lengths_into_powers_of_two():
    doc_indices, lengths = decompose_lengths(np.array([1, 8, 23]), max_length=8)
    assert list(zip(doc_indices, lengths)) == [
        (0, 1),
        (1, 8),
        (2, 8),
        (2, 8),
        (2, 4),
        (2, 2),
        (2, 1),
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_concatenated_chunks_reconstruct_documents(spark, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = [
        None,
        "",
        " ",
        prose(rng, 20_000, "cc"),
        *(prose(rng, rng.randrange(90), "bb") for _ in range(300)),
    ]
    tokens_by_doc = {doc_id: [] for doc_id in range(len(texts))}
    for doc_id, start, length, _, ids in rows(
        chunk_documents(
            make_documents_df(spark, texts), get_tokenizer_path(name), 1, 64
        )
    ):
        assert (
            start == len(tokens_by_doc[doc_id])
            and length == len(ids) // 4
            and length in (1, 2, 4, 8, 16, 32, 64)
        )
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert list(tokens_by_doc.values()) == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def test_batches_are_full_and_have_uniform_sequence_length(spark, many_partitions):
    rng = random.Random(1)
    chunks_df = chunk_documents(
        make_documents_df(spark, [prose(rng, 30) for _ in range(200)]),
        get_tokenizer_path(),
        1,
        16,
    )
    packed_rows = rows(
        bucket_chunks(chunks_df, batch_tokens=64),
        "sequence_id",
        "length",
        "batch",
        "doc_id",
        "start",
    )
    assert len({row[0] for row in packed_rows}) == len(packed_rows) == chunks_df.count()
    batch_sizes = Counter(row[1:3] for row in packed_rows)
    assert list(batch_sizes) == sorted(batch_sizes)
    assert all(
        size * length == 64 or (length, batch + 1) not in batch_sizes
        for (length, batch), size in batch_sizes.items()
    )
    assert packed_rows == rows(
        bucket_chunks(chunks_df.repartition(7), 64),
        "sequence_id",
        "length",
        "batch",
        "doc_id",
        "start",
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    packed_rows = bucket_chunks(
        chunk_documents(make_edge_case_documents_df(spark), get_tokenizer_path(), 1)
    ).collect()
    assert [
        (row.length, row.doc_tokens) for row in packed_rows if row.doc_id in (0, 1)
    ] == [(1, 1), (1, 1)]
    for doc_id, num_copies in ((4, 1), (5, 2), (None, 1)):
        doc_rows = [row for row in packed_rows if row.doc_id == doc_id]
        assert (
            sum(row.length for row in doc_rows) == num_copies * doc_rows[0].doc_tokens
        )
    assert len({row.sequence_id for row in packed_rows}) == len(packed_rows)
    assert bucket_chunks(
        chunk_documents(make_documents_df(spark, []), get_tokenizer_path(), 1)
    ).isEmpty()


def test_manifest_checksums_match_token_ids(spark, tokenizer):
    folder = get_sample_folder("sf0.001")
    documents = rows(queries.read_table(spark, folder, "documents"), "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in documents
    }
    manifest = queries.build_packing_manifest(spark, folder).collect()
    assert sum(row.length for row in manifest) == sum(map(len, tokens_by_doc.values()))
    assert all(
        row.ids_crc32
        == zlib.crc32(tokens_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in manifest
    )
