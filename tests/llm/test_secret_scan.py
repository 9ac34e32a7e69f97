"""Tests for secret scanning and redaction. All keys, tokens and passwords here are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from jobscope.llm import decoding, queries
from jobscope.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.support import make_documents_df, make_edge_case_documents_df, prose
from tests.support import rows, get_sample_folder

FAKE_AWS_KEY = "AKIA" + "MADEUP0123456789"
PASSWORD_ASSIGNMENT = 'password = "Not-a-real-one-42'
FRAGMENTS = [
    "Token",
    "ſecret",
    "apikey",
    "=",
    ": ",
    '"',
    "AKIA",
    "0123456",
    "f",
    "é",
    "%41",
    "\n",
]

ENCODERS = {
    "url": lambda data: "".join(f"%{byte:02X}" for byte in data).encode(),
    "unicode": lambda data: "".join(f"\\u{byte:04x}" for byte in data).encode(),
    "base64": base64.b64encode,
    "base64/gzip": lambda data: base64.urlsafe_b64encode(
        gzip.compress(data, mtime=0)
    ).rstrip(b"="),
    "base64/zlib": lambda data: base64.b64encode(zlib.compress(data)),
    "base64/bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "base64/xz": lambda data: base64.encodebytes(lzma.compress(data)).strip(),
    "base64/zstd": lambda data: base64.b64encode(zstandard.compress(data * 3)),
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def find_secret_matches(text: str) -> list[tuple[str, str, str]]:
    return [
        (finding.kind, text[finding.start : finding.end], finding.layers)
        for finding in find_secrets([text])[0]
    ]


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_plaintext_findings_match_reference_implementation(fragments):
    text = "".join(fragments * 3)
    assert [
        finding[:3] for finding in find_secrets([text])[0] if not finding.layers
    ] == find_reference_spans(text)


def test_short_match_suppresses_overlapping_match():
    assert find_secret_matches("token=secret: MadeUpMadeUpMadeUp") == []


@pytest.mark.parametrize("outer", ENCODERS)
@pytest.mark.parametrize("inner", ENCODERS)
def test_decodes_two_nested_encodings_and_maps_spans_to_source(outer, inner):
    encoded = ENCODERS[outer](
        ENCODERS[inner](f"{FAKE_AWS_KEY} ".encode()) + b" "
    ).decode()
    matches = [
        match
        for kind, match, _ in find_secret_matches(f"é🙂 ({encoded}) é")
        if kind == "access"
    ]
    assert matches and all(match in encoded for match in matches)


def test_spans_cover_only_the_encoded_secret():
    assert find_secret_matches(f"see ?a={quote(PASSWORD_ASSIGNMENT)}&b=1") == [
        ("assign", quote(PASSWORD_ASSIGNMENT), "url")
    ]
    assert find_secret_matches(f"see ?a={quote_plus(PASSWORD_ASSIGNMENT)}&b=1") == [
        ("assign", quote_plus(PASSWORD_ASSIGNMENT), "url")
    ]
    parts = "é is ", f"{FAKE_AWS_KEY}X", " indeed, it is"
    prefix, secret, suffix = (
        base64.b64encode(part.encode()).decode() for part in parts
    )
    assert find_secret_matches(f"path/x{prefix}{secret}{suffix}") == [
        ("access", secret, "base64")
    ]
    obfuscated = (
        f"\N{FULLWIDTH LATIN CAPITAL LETTER A}K\N{ZWSP}&#73;\\x41{FAKE_AWS_KEY[4:]}"
    )
    assert find_secret_matches(f"… {obfuscated} …") == [
        ("access", obfuscated, "unicode")
    ]


def test_decoding_has_no_depth_limit():
    assert "/".join(["url"] * 301) in [
        layers
        for *_, layers in find_secret_matches(f"%{'25' * 300}41{FAKE_AWS_KEY[1:]}")
    ]


def test_layer_that_decodes_to_itself_is_visited_once(monkeypatch):
    def identity_decoder(layer):
        return [
            decoding.Layer(layer.data, "copy", layer, lambda start, end: (start, end))
        ]

    monkeypatch.setattr(decoding, "_base64_runs", identity_decoder)
    assert len(list(decoding.decode_layers(b"over and over", 100))) == 2


def test_reports_stream_exceeding_decompression_limit():
    text = base64.b64encode(gzip.compress(bytes(100_000), mtime=0)).decode()
    assert [
        finding.kind for finding in find_secrets([text], max_inflated_bytes=1000)[0]
    ] == ["unread"]
    assert find_secrets([text]) == [[]]


def test_detects_secret_in_truncated_stream():
    data = gzip.compress(
        f"{FAKE_AWS_KEY} {prose(random.Random(0), 500)}".encode(), mtime=0
    )
    assert [
        kind for kind, *_ in find_secret_matches(base64.b64encode(data[:-60]).decode())
    ] == ["access"]


def test_redaction_removes_all_secrets(spark):
    filler = prose(random.Random(1), 50_000, "bb")
    texts = [
        f"{filler} token: {'ab12' * 8}, {ENCODERS['url'](FAKE_AWS_KEY.encode()).decode()}!",
        "100%25 &amp; clean",
        None,
    ]
    redacted_df = redact_secrets(make_documents_df(spark, texts))
    assert rows(redacted_df) == rows(
        make_documents_df(spark, [f"{filler} [REDACTED], [REDACTED]!", *texts[1:]])
    )
    assert rows(scan_secrets(redacted_df), "findings") == 3 * [([],)]


def test_handles_edge_case_rows_and_empty_input(spark):
    assert rows(scan_secrets(make_edge_case_documents_df(spark)), "findings") == 8 * [
        ([],)
    ]
    assert rows(redact_secrets(make_edge_case_documents_df(spark))) == rows(
        make_edge_case_documents_df(spark)
    )
    assert scan_secrets(make_documents_df(spark, [])).isEmpty()


def test_report_hashes_and_counts_plaintext_findings(spark):
    folder = get_sample_folder("sf0.01")
    texts_by_id = dict(
        rows(queries.read_table(spark, folder, "documents"), "doc_id", "text")
    )
    report = queries.build_secret_report(spark, folder).collect()
    assert len(report) == len(texts_by_id) and any(row.spans for row in report)
    for row in report:
        spans = find_reference_spans(texts_by_id[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
