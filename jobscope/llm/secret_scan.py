"""Detection and redaction of credentials, including those nested in any number of encodings."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from jobscope.llm.batches import BatchIterator, chunks, map_batches, map_texts
from jobscope.llm.decoding import (
    BASE64_PATTERN,
    CONFUSABLE_PATTERN,
    UNICODE_ESCAPE_PATTERN,
    URL_ESCAPE_PATTERN,
    decode_layers,
)

# Maps each kind of secret to (regex, capture group holding the secret, minimum length of that group).
RULES = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# Compressed data that is too large to scan may contain secrets, so it is reported as its own kind of finding.
UNREAD = "unread"
MAX_INFLATED_BYTES = 1 << 26

_FINDING_KINDS = [*RULES, UNREAD]
_COMPILED_RULES = [
    (kind, re.compile(pattern.encode()), group, min_length)
    for kind, (pattern, group, min_length) in RULES.items()
]
_PREFILTER_PATTERN = "|".join(
    [
        *(rule[0] for rule in RULES.values()),
        URL_ESCAPE_PATTERN,
        UNICODE_ESCAPE_PATTERN,
        CONFUSABLE_PATTERN,
        BASE64_PATTERN,
    ]
)
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "layers": pa.string(),
        }
    )
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    layers: str


def scan_secrets(
    documents: DataFrame, *, max_inflated_bytes: int = MAX_INFLATED_BYTES
) -> DataFrame:
    """Return (doc_id, findings) for every row of `documents` (doc_id, text), including duplicates.

    Each finding has a `kind`, a code point range [`start`, `end`), and its encoding `layers`, such as
    `url/base64/gzip`, or empty for plaintext. In each layer, each kind is matched left to right without overlap,
    and matches that are too short are dropped. Findings are sorted by start, kind and end. A finding reached by
    several decoding paths is reported once, with the fewest layers. Null and empty texts have no findings.

    Once a text decompresses to more than `max_inflated_bytes`, its remaining streams are reported as `unread`.
    """
    return map_texts(
        documents,
        lambda texts: [
            pa.array(find_secrets(texts, max_inflated_bytes), _FINDINGS_TYPE)
        ],
        "findings array<struct<kind: string, start: long, end: long, layers: string>>",
        chunk_bytes=1 << 22,
    )


def redact_secrets(
    documents: DataFrame,
    placeholder: str = "[REDACTED]",
    *,
    max_inflated_bytes: int = MAX_INFLATED_BYTES
) -> DataFrame:
    """Replace each group of overlapping findings in `text` with `placeholder`, preserving nulls and all other data."""

    def redact_batches(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for chunk, texts in chunks(batch, 1 << 22):
                texts_with_findings = zip(
                    texts, find_secrets(texts, max_inflated_bytes)
                )
                redacted_texts = [
                    _redact_text(text, findings, placeholder) if findings else None
                    for text, findings in texts_with_findings
                ]
                text_column = pc.coalesce(
                    pa.array(redacted_texts, chunk["text"].type), chunk["text"]
                )
                yield chunk.set_column(
                    chunk.schema.get_field_index("text"), "text", text_column
                )

    return map_batches(documents, redact_batches, documents.schema)


def find_secrets(
    texts: Sequence[str], max_inflated_bytes: int = MAX_INFLATED_BYTES
) -> list[list[Finding]]:
    """Return the findings for each text. A fast regex prefilter skips texts with nothing to match or decode."""
    candidate_mask = pc.match_substring_regex(
        pa.array(texts, pa.large_string()), _PREFILTER_PATTERN
    ).to_pylist()
    return [
        _scan_text(text, max_inflated_bytes) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _scan_text(text: str, max_inflated_bytes: int) -> list[Finding]:
    data, layers_by_match = text.encode(), {}
    for layer, is_decoded in decode_layers(data, max_inflated_bytes):
        for kind, start, end in (
            _matches(layer.data) if is_decoded else [(UNREAD, 0, len(layer.data))]
        ):
            encodings = [
                ancestor.encoding for ancestor in layer.lineage() if ancestor.encoding
            ]
            layers_by_match.setdefault(
                (kind, *layer.origin(start, end)), "/".join(reversed(encodings))
            )
    code_point_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    findings = [
        Finding(kind, *code_point_offsets.searchsorted(span).tolist(), layers)
        for (kind, *span), layers in layers_by_match.items()
    ]
    return sorted(
        findings,
        key=lambda finding: (
            finding.start,
            _FINDING_KINDS.index(finding.kind),
            finding.end,
        ),
    )


def _matches(data: bytes) -> Iterator[tuple[str, int, int]]:
    for kind, pattern, group, min_length in _COMPILED_RULES:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(data)
            if len(match[group]) >= min_length
        )


def _redact_text(text: str, findings: list[Finding], placeholder: str) -> str:
    parts, position = [], 0
    for finding in findings:
        if finding.start >= position:
            parts += [text[position : finding.start], placeholder]
        position = max(position, finding.end)
    return "".join([*parts, text[position:]])
