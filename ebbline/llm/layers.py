"""Decoding of nested encodings in a text, with offset mappings back to the original text."""

import binascii
import bz2
import lzma
import re
import sys
import unicodedata
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

Span = tuple[int, int]

# These patterns behave the same in Python and in RE2, which prefilters the texts to decode.
PERCENT_ESCAPE = "%[C-Fc-f][0-9A-Fa-f](?:%[89ABab][0-9A-Fa-f]){1,3}|%[0-7][0-9A-Fa-f]"
UNICODE_ESCAPE = (
    r"\\x[0-9A-Fa-f]{2}|[\\%]u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}"
    r"|&#[xX][0-9A-Fa-f]{1,6};|&#[0-9]{1,7};"
    # Invisible characters, then full-width and mathematical homoglyphs of ASCII.
    "|[\xad\u200b-\u200d\u2060\ufeff\uff01-\uff5e\U0001d400-\U0001d7ff]"
)
BASE64_RUN = (
    r"(?:[A-Za-z0-9+/_-]{60,}\r?\n)+[A-Za-z0-9+/_-]+={0,2}|[A-Za-z0-9+/_-]{16,}={0,2}"
)

# Magic bytes and decompressor factory for each compression format.
_COMPRESSIONS = {
    "gzip": ((b"\x1f\x8b",), lambda: zlib.decompressobj(31)),
    "zlib": ((b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"), zlib.decompressobj),
    "bzip2": ((b"BZh",), bz2.BZ2Decompressor),
    "xz": ((b"\xfd7zXZ\x00",), lambda: lzma.LZMADecompressor(memlimit=1 << 27)),
}
_MAGIC = re.compile(
    b"|".join(re.escape(m) for magic, _ in _COMPRESSIONS.values() for m in magic)
)
_DAMAGED = (zlib.error, lzma.LZMAError, OSError)
_PROBED_BYTES = 1 << 12

# Matches a multi-byte character in text where each invalid byte was decoded as a surrogate.
_WIDE = re.compile(r"[^\x00-\x7f\udc80-\udcff]")


@dataclass(frozen=True)
class Layer:
    """A text, the parent layer it was decoded from, and a mapping of its spans to the parent."""

    text: str
    encodings: tuple[str, ...] = ()
    parent: "Layer | None" = None
    to_parent: Callable[[int, int], Span] | None = None

    def locate(self, start: int, end: int) -> Span:
        """Map a span in this layer to the span that encodes it in the original text."""
        layer = self
        while layer.parent is not None:
            (start, end), layer = layer.to_parent(start, end), layer.parent
        return start, end

    def unwrap(self, max_bytes: int) -> Iterator["Layer"]:
        """Yield the layers one decoding step deeper. Decompression stops just past ``max_bytes``."""
        for match in re.finditer(BASE64_RUN, self.text):
            line_spans = [
                line.span()
                for line in re.compile(r"\S+").finditer(self.text, *match.span())
            ]
            # Long lines may be one line-wrapped value or one value per line.
            for start, end in dict.fromkeys([match.span(), *line_spans]):
                # Try every alignment: a value may start mid-match, e.g. after a URL path.
                for first in range(start, min(start + 4, end)):
                    yield from self._from_base64(first, end, max_bytes)
        yield from self._rewritten("url", PERCENT_ESCAPE, _percent_character)
        yield from self._rewritten("unicode", UNICODE_ESCAPE, _decode_unicode_escape)

    def _inner(
        self, text: str, to_parent: Callable[[int, int], Span], *names: str
    ) -> "Layer":
        return Layer(text, (*self.encodings, *names), self, to_parent)

    def _rewritten(
        self, name: str, pattern: str, decode: Callable[[str], str]
    ) -> Iterator["Layer"]:
        """Yield the full text with escapes decoded, since a secret may be only partly escaped."""
        starts, edits, chars_removed = [0], [(0, 0, 0)], 0

        def replace_escape(escape: re.Match) -> str:
            nonlocal chars_removed
            decoded = decode(escape[0])
            starts.append(escape.start() - chars_removed)
            edits.append((starts[-1] + len(decoded), *escape.span()))
            chars_removed += len(escape[0]) - len(decoded)
            return decoded

        def get_source_span(position: int) -> Span:
            decoded_end, start, end = edits[bisect_right(starts, position) - 1]
            offset = position - decoded_end
            return (start, end) if offset < 0 else (end + offset, end + offset + 1)

        text = re.sub(pattern, replace_escape, self.text)
        if text and text != self.text:
            yield self._inner(
                text,
                lambda start, end: (
                    get_source_span(start)[0],
                    get_source_span(end - 1)[1],
                ),
                name,
            )

    def _from_base64(self, first: int, last: int, max_bytes: int) -> Iterator["Layer"]:
        encoded = self.text[first:last].rstrip("=")
        normalized = "".join(encoded.split()).replace("-", "+").replace("_", "/")
        data = binascii.a2b_base64(
            (normalized[:-1] if len(normalized) % 4 == 1 else normalized) + "=="
        )

        def get_encoded_span(start: int, end: int) -> Span:
            if len(normalized) != len(encoded):
                return first, last
            return first + start * 4 // 3, (
                last if end == len(data) else first - (-end * 4 // 3)
            )

        def build_layer(
            byte_start: int, byte_end: int, content: bytes, formats: list[str]
        ) -> "Layer":
            text, to_byte_offset = _decode_with_offsets(content, max_bytes)

            def to_parent(start: int, end: int) -> Span:
                if formats:
                    return get_encoded_span(byte_start, byte_end)
                return get_encoded_span(
                    byte_start + to_byte_offset(start), byte_start + to_byte_offset(end)
                )

            return self._inner(text, to_parent, "base64", *formats)

        for byte_start, byte_end, content, formats in _split_streams(data, max_bytes):
            if content:
                yield build_layer(byte_start, byte_end, content, formats)


def _percent_character(escape: str) -> str:
    return bytes.fromhex(escape.replace("%", "")).decode(errors="replace")


def _decode_unicode_escape(escape: str) -> str:
    if len(escape) == 1:
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    is_decimal = escape.startswith("&#") and escape[2].isdigit()
    code_point = int(escape[2:].strip("xX{};"), 10 if is_decimal else 16)
    return chr(
        code_point
        if code_point <= sys.maxunicode and not 0xD800 <= code_point < 0xE000
        else 0xFFFD
    )


def _decode_with_offsets(
    data: bytes, max_bytes: int
) -> tuple[str, Callable[[int], int]]:
    """Return the decoded text, with ``?`` for invalid bytes, and a character-to-byte offset map."""
    if len(data) > max_bytes or data.isascii():
        return data.decode("latin-1"), lambda offset: offset
    text = data.decode(errors="surrogateescape")
    continuation_offsets = [
        match.start() for match in _WIDE.finditer(text) for _ in match[0].encode()[1:]
    ]
    return text.encode(errors="replace").decode(), lambda offset: offset + bisect_left(
        continuation_offsets, offset
    )


def _split_streams(
    data: bytes, max_bytes: int
) -> Iterator[tuple[int, int, bytes, list[str]]]:
    """Yield (start, end, content, formats) for each compressed stream and the bytes between them.

    Uncompressed bytes can look like a stream header, so a truncated stream is yielded both
    decompressed and raw.
    """
    cursor = 0
    for start in (match.start() for match in _MAGIC.finditer(data)):
        if start < cursor or not _has_valid_header(data[start : start + _PROBED_BYTES]):
            continue
        content, formats, consumed = _decompress(data[start:], max_bytes)
        if consumed:
            yield cursor, start, data[cursor:start], []
            cursor = start + consumed
        if formats:
            yield start, cursor if consumed else len(data), content, formats
        if formats and len(content) > max_bytes and not consumed:
            # All remaining data is reported as too large, so skip decompressing its streams.
            yield cursor, start, data[cursor:start], []
            return
    yield cursor, len(data), data[cursor:], []


def _detect_format(data: bytes) -> str | None:
    names = (
        name for name, (magic, _) in _COMPRESSIONS.items() if data.startswith(magic)
    )
    return next(names, None)


def _has_valid_header(header: bytes) -> bool:
    """Reject most false-positive magic bytes without copying all the data that follows each."""
    try:
        _COMPRESSIONS[_detect_format(header)][1]().decompress(header, _PROBED_BYTES)
    except _DAMAGED:
        return False
    return True


def _decompress(data: bytes, max_bytes: int) -> tuple[bytes, list[str], int]:
    """Decompress nested streams until the data is uncompressed, too large, or already seen.

    Returns the content, its formats, and the bytes ``_inflate`` consumed for the outermost format.
    """
    formats, seen, outer_consumed = [], set(), 0
    while (
        len(data) <= max_bytes
        and hash(data) not in seen
        and (name := _detect_format(data))
    ):
        seen.add(hash(data))
        decompressed, consumed = _inflate(name, data, max_bytes)
        if decompressed:
            data = decompressed
            outer_consumed = outer_consumed if formats else consumed
            formats.append(name)
    return data, formats, outer_consumed


def _inflate(name: str, data: bytes, max_bytes: int) -> tuple[bytes, int]:
    """Decompress as much as possible of the concatenated streams of one format.

    Returns the output and the number of input bytes consumed, which is 0 if the last stream was
    not read to its end.
    """
    (magic, make_decompressor), decompressed, input_size = (
        _COMPRESSIONS[name],
        bytearray(),
        len(data),
    )
    while data.startswith(magic) and len(decompressed) <= max_bytes:
        decompressor = make_decompressor()
        try:
            decompressed += decompressor.decompress(
                data, max_bytes + 1 - len(decompressed)
            )
        except _DAMAGED:
            break
        if not decompressor.eof:
            return bytes(decompressed), 0
        data = decompressor.unused_data
    return bytes(decompressed), input_size - len(data)
