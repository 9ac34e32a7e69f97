"""Decoding of nested encodings: URL escapes, Unicode escapes and confusables, base64 and compression.

A layer holds the output of one decoding step and an offset mapping to its parent layer. A worklist algorithm
applies every decoder to every layer until no new layers are produced.
"""

import binascii
import bz2
import gzip
import html
import io
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from hashlib import blake2b

import zstandard

Span = tuple[int, int]

URL_ESCAPE_PATTERN = r"%[0-9A-Fa-f]{2}"
UNICODE_ESCAPE_PATTERN = (
    r"[\\%]u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2}"
    r"""|\\["'/\\n]|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[a-z]{2,8});"""
)
# Invisible characters and ASCII confusables: the non-breaking space, full-width forms and mathematical forms.
_INVISIBLE_CHARS = (
    "\N{SOFT HYPHEN}\N{ZWSP}\N{ZWNJ}\N{ZWJ}\N{WORD JOINER}\N{BYTE ORDER MARK}"
)
CONFUSABLE_PATTERN = (
    f"[{_INVISIBLE_CHARS}\xa0\U0000ff01-\U0000ff5e\U0001d400-\U0001d7ff]"
)
# 22 standard or URL-safe base64 characters encode 16 bytes, the minimum secret length.
BASE64_PATTERN = r"[A-Za-z0-9+/_-]{22,}"

_URL_ESCAPE_RE = re.compile(URL_ESCAPE_PATTERN.encode())
_URL_ESCAPE_OR_SPACE_RE = re.compile(rf"{URL_ESCAPE_PATTERN}|\+".encode())
_UNICODE_SEQUENCE_RE = re.compile(
    UNICODE_ESCAPE_PATTERN.encode() + rb"|[\xc2\xe2\xef\xf0][\x80-\xbf]{1,3}"
)
_ESCAPE_TO_WORD_END_RE = re.compile(
    rb"(?:%b|%b)[^ \n]*" % (_URL_ESCAPE_RE.pattern, _UNICODE_SEQUENCE_RE.pattern)
)
# A secret spans at most three words on a single line: a name, an operator and a value.
_TRAILING_CONTEXT_RE = re.compile(rb"[^ \n]*(?: ++[^ \n]+){0,2}")
_CONFUSABLE_RE = re.compile(CONFUSABLE_PATTERN)
_WRAPPED_BASE64_RE = re.compile(
    BASE64_PATTERN.encode() + rb"(?:(?<=[A-Za-z0-9+/]{60})\r?\n[A-Za-z0-9+/]+)*={0,2}"
)
_BASE64_SEPARATOR_RE = re.compile(rb"[\r\n=]+")
_URLSAFE_TO_STANDARD_BASE64 = bytes.maketrans(b"-_", b"+/")

# Magic bytes of each supported compression format.
_COMPRESSION_MAGIC_RE = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY)"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)


@dataclass(frozen=True)
class Layer:
    """The output of one decoding step. `to_parent` maps a span of `data` to its source span in the parent layer."""

    data: bytes
    encoding: str = ""
    parent: "Layer | None" = None
    to_parent: Callable[[int, int], Span] | None = None

    def lineage(self) -> Iterator["Layer"]:
        """Yield this layer and its ancestors, innermost first, excluding the root layer."""
        layer = self
        while layer.parent:
            yield layer
            layer = layer.parent

    def origin(self, start: int, end: int) -> Span:
        """Map a span of this layer to its source span in the root layer."""
        for layer in self.lineage():
            start, end = layer.to_parent(start, end)
        return start, end


def decode_layers(
    data: bytes, max_decompressed_bytes: int
) -> Iterator[tuple[Layer, bool]]:
    """Yield (layer, is_complete) for `data` and every layer nested in it, outermost first.

    Nesting depth is unlimited. Layers are deduplicated by content and source span, which breaks cycles and merges
    equivalent decoding orders. Only decompression can expand the data, and `max_decompressed_bytes` caps its total
    output; a stream that exceeds the cap is reported as incomplete.
    """
    worklist, seen = deque([Layer(data)]), set()
    while worklist:
        layer = worklist.popleft()
        yield layer, True
        children = [*_unescape_layer(layer), *_base64_runs(layer)]
        for magic_match in _COMPRESSION_MAGIC_RE.finditer(layer.data):
            child = _decompress(layer, magic_match, max_decompressed_bytes + 1)
            if len(child.data) > max_decompressed_bytes:
                yield child, False
            else:
                children.append(child)
            max_decompressed_bytes = max(max_decompressed_bytes - len(child.data), 0)
        for child in children:
            if (
                child.data
                and (
                    key := (
                        blake2b(child.data).digest(),
                        child.origin(0, len(child.data)),
                    )
                )
                not in seen
            ):
                seen.add(key)
                worklist.append(child)


def _decode_span(
    layer: Layer,
    span: Span,
    encoding: str,
    pattern: re.Pattern,
    decode: Callable[[bytes], bytes],
) -> Layer:
    """Return a child layer containing `span` of `layer` with every match of `pattern` decoded."""
    data, position = bytearray(), span[0]
    decoded_starts = [0]
    replacements = [(0, position, position)]
    for match in pattern.finditer(layer.data, *span):
        data += layer.data[position : match.start()]
        decoded_starts.append(len(data))
        data += decode(match[0])
        replacements.append((len(data), *match.span()))
        position = match.end()
    data += layer.data[position : span[1]]

    def get_source_span(index: int) -> Span:
        decoded_end, start, end = replacements[bisect_right(decoded_starts, index) - 1]
        return (
            (start, end)
            if index < decoded_end
            else (end + index - decoded_end, end + index - decoded_end + 1)
        )

    return Layer(
        bytes(data),
        encoding,
        layer,
        lambda start, end: (get_source_span(start)[0], get_source_span(end - 1)[1]),
    )


def _find_escaped_spans(data: bytes) -> list[Span]:
    """Return the spans of words containing escapes, with enough context to cover a secret. Overlaps are merged."""
    spans, reversed_data = [], data[::-1]
    for match in _ESCAPE_TO_WORD_END_RE.finditer(data):
        start = (
            len(data)
            - _TRAILING_CONTEXT_RE.match(reversed_data, len(data) - match.start()).end()
        )
        if spans and start < spans[-1][1]:
            start, _ = spans.pop()
        spans.append((start, _TRAILING_CONTEXT_RE.match(data, match.end()).end()))
    return spans


def _unescape_layer(layer: Layer) -> Iterator[Layer]:
    """Yield child layers for the spans from `_find_escaped_spans`, each decoding one level of one escape type."""
    for start, end in _find_escaped_spans(layer.data):
        # A plus sign in a URL can be a literal plus or a space, so try both interpretations.
        for encoding, detection_pattern, pattern, decode in (
            ("url", _URL_ESCAPE_RE, _URL_ESCAPE_RE, _decode_url_escape),
            ("url", _URL_ESCAPE_RE, _URL_ESCAPE_OR_SPACE_RE, _decode_url_escape),
            (
                "unicode",
                _UNICODE_SEQUENCE_RE,
                _UNICODE_SEQUENCE_RE,
                _decode_unicode_sequence,
            ),
        ):
            if detection_pattern.search(layer.data, start, end):
                decoded = _decode_span(layer, (start, end), encoding, pattern, decode)
                if decoded.data != layer.data[start:end]:
                    yield decoded


def _decode_url_escape(escape: bytes) -> bytes:
    return b" " if escape == b"+" else binascii.unhexlify(escape[1:])


def _decode_unicode_sequence(form: bytes) -> bytes:
    text = form.decode(errors="replace")
    if not form.isascii():
        if not _CONFUSABLE_RE.fullmatch(text):
            return form
        return (
            b""
            if text in _INVISIBLE_CHARS
            else unicodedata.normalize("NFKC", text).encode()
        )
    if text[0] == "&":
        return html.unescape(text).encode()
    if len(text) == 2:
        return b"\n" if text == r"\n" else form[1:]
    return chr(min(int(text[2:].strip("{}"), 16), 0x10FFFF)).encode(errors="replace")


def _base64_runs(layer: Layer) -> Iterator[Layer]:
    """Decode each run of base64 characters at all four alignments, since it may be prefixed by unrelated text."""
    for match in _WRAPPED_BASE64_RE.finditer(layer.data):
        encoded_layer = _decode_span(
            layer, match.span(), "", _BASE64_SEPARATOR_RE, lambda _: b""
        )
        for offset in range(4):
            yield _decode_base64(encoded_layer, offset)


def _decode_base64(encoded_layer: Layer, offset: int) -> Layer:
    payload = encoded_layer.data[offset:].translate(_URLSAFE_TO_STANDARD_BASE64)
    data = binascii.a2b_base64(
        payload[: len(payload) - (len(payload) % 4 == 1)] + b"=="
    )
    return Layer(
        data,
        "base64",
        encoded_layer,
        lambda start, end: (offset + start * 4 // 3, offset + (end * 4 + 2) // 3),
    )


def _decompress(layer: Layer, magic_match: re.Match, max_bytes: int) -> Layer:
    """Decompress up to `max_bytes` of the stream at `magic_match`, keeping any output read before an error.

    Every output span maps back to the whole compressed stream.
    """
    stream = memoryview(layer.data)[magic_match.start() :]
    data = bytearray()
    with suppress(EOFError, OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
        if magic_match.lastgroup == "zlib":
            data += zlib.decompressobj().decompress(stream, max_bytes)
        else:
            codec = {"gzip": gzip, "bzip2": bz2, "xz": lzma, "zstd": zstandard}[
                magic_match.lastgroup
            ]
            reader = codec.open(io.BytesIO(stream), "rb")
            while len(data) < max_bytes and (
                chunk := reader.read1(min(max_bytes - len(data), 1 << 16))
            ):
                data += chunk
    return Layer(
        bytes(data),
        magic_match.lastgroup,
        layer,
        lambda *_: (magic_match.start(), len(layer.data)),
    )
