"""Detect credentials in text, including in nested URL, Unicode, base64 and compressed encodings."""

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, concat_ws, transform

from ebbline.llm.batches import CHUNK_SIZE, map_last_column
from ebbline.llm.layers import BASE64_RUN, PERCENT_ESCAPE, UNICODE_ESCAPE, Layer
from ebbline.llm.texts import sanitize_texts

# Maps each kind to (regex whose capture group is the secret, minimum secret length).
DETECTORS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]{32,})", 32),
}
UNSCANNED = "unscanned"
KINDS = (*DETECTORS, UNSCANNED)

_PREFILTER_PATTERN = "|".join(
    [
        *(pattern for pattern, _ in DETECTORS.values()),
        PERCENT_ESCAPE,
        UNICODE_ESCAPE,
        BASE64_RUN,
    ]
)
_FINDINGS_SCHEMA = "findings array<struct<kind string, start bigint, end bigint, layers array<string>>>"


def scan_secrets(
    documents: DataFrame, max_expansion: int = 1 << 24, whole_matches: bool = False
) -> DataFrame:
    """Scan each (``doc_id``, ``text``) row for secrets in a single pass without a shuffle.

    Nested encodings are decoded to any depth using a worklist, and every layer is scanned. Layers
    already seen at the same source span are skipped to break cycles. A vectorized prefilter skips
    texts with nothing to report or decode.

    Null and empty texts have no findings, and long texts are not truncated. Each input row
    produces one output row, including duplicates and rows with a null id. Empty input produces no
    rows, and extra columns are ignored.

    Args:
        max_expansion: Number of decoded characters allowed beyond 64 times the text length, as a
            guard against decompression bombs. Content over the limit is reported as an
            ``unscanned`` finding rather than treated as clean.
        whole_matches: Whether an assignment's span starts at its keyword rather than its value.

    Returns:
        ``doc_id`` and ``findings``, sorted by start and kind. Each finding has a ``kind``, the
        secret's ``start`` and exclusive ``end`` as code point offsets into the original text, and
        its encoding ``layers``, outermost first.
    """

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        findings = [[]] * len(texts)
        is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(is_candidate):
            findings[row] = find_secrets(
                texts[row].as_py(), max_expansion, whole_matches
            )
        fields = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        return [
            pa.array(
                findings,
                pa.list_(pa.struct(fields | {"layers": pa.list_(pa.string())})),
            )
        ]

    return map_last_column(
        sanitize_texts(documents, "doc_id"),
        scan_batch,
        _FINDINGS_SCHEMA,
        8 * CHUNK_SIZE,
    )


def find_secrets(
    text: str, max_expansion: int, whole_matches: bool = False
) -> list[tuple[str, int, int, tuple[str, ...]]]:
    """Find secrets in one text. A span matched in several layers is attributed to the outermost."""
    budget = 65 * len(text) + max_expansion
    findings = {}
    seen = set()
    worklist = [iter([Layer(text)])]
    while worklist:
        if (layer := next(worklist[-1], None)) is None:
            worklist.pop()
            continue
        full_span = (0, len(layer.text))
        layer_key = (
            layer.locate(*full_span),
            hashlib.blake2b(layer.text.encode()).digest(),
        )
        if layer_key in seen:
            continue
        seen.add(layer_key)
        if len(layer.text) > budget:
            # Halving bounds the work for any number of decompression bombs while leaving some
            # budget for the other layers.
            matches = [(UNSCANNED, *full_span)]
            budget = budget // 2
        else:
            matches = _iter_matches(layer.text, whole_matches)
            budget = budget - len(layer.text)
            worklist.append(layer.unwrap(budget))
        for kind, start, end in matches:
            key = (kind, *layer.locate(start, end))
            findings[key] = min(
                findings.get(key, layer.encodings), layer.encodings, key=len
            )
    sorted_keys = sorted(
        findings, key=lambda key: (key[1], KINDS.index(key[0]), key[2])
    )
    return [(*key, findings[key]) for key in sorted_keys]


def _iter_matches(text: str, whole_matches: bool) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, min_length) in DETECTORS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield kind, *match.span(0 if whole_matches else 1)


def format_spans(findings: Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` entries."""
    parts = transform(
        findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
    )
    return array_join(parts, ",")
