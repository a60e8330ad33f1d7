"""Test secret scanning. All credentials in this file are fake and grant no access."""

import base64
import bz2
import gzip
import itertools
import lzma
import random
import re
import zlib
from collections import Counter

import pytest

from ebbline.llm import layers
from ebbline.llm.secret_scan import find_secrets, scan_secrets
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0" * 2
FAKE_PASSWORD_LINE = "password = notarealone"
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def packed(compress):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODERS = {
    ("url",): lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    ("unicode",): lambda text: "".join(
        f"\\u{ord(character):04x}" for character in text
    ),
    ("base64",): packed(bytes),
    ("base64", "gzip"): packed(gzip.compress),
    ("base64", "bzip2"): packed(bz2.compress),
    ("base64", "xz", "zlib"): packed(
        lambda data: lzma.compress(zlib.compress(data), preset=0)
    ),
}


def findings(text: str) -> list[tuple]:
    return find_secrets(text, max_expansion=1 << 16)


def test_plaintext_findings_match_reference_rules(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_KEY",
        "passwd",
        "\N{LATIN SMALL LETTER LONG S}ecret",
        FAKE_ACCESS_KEY,
        "AKIA",
    ]
    fragments += [
        *"==::\"' \n",
        "\N{GRINNING FACE}",
        "0123456789abcdef",
        "0123456789abcdef",
        "shorty",
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n, "".join(rng.choices(fragments, k=60))) for n in range(100, 400)),
    ]
    expected = Counter()
    for doc_id, text in rows:
        spans = [
            (kind, *match.span(1))
            for kind, (pattern, min_length) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        ]
        expected[doc_id, *sorted(spans, key=lambda span: span[1])] += 1
    actual = scan_secrets(documents(spark, rows)).collect()
    assert (
        Counter((i, *(f[:3] for f in spans if not f.layers)) for i, spans in actual)
        == expected
    )
    assert {span[0] for _, *spans in expected for span in spans} == set(REFERENCE_RULES)
    assert scan_secrets(documents(spark, [])).collect() == []


def test_three_nested_encodings_are_decoded_and_mapped_to_source_offsets(spark):
    encoding_chains = list(itertools.product(ENCODERS, repeat=3))
    texts = []
    for outer, middle, inner in encoding_chains:
        encoded = ENCODERS[outer](ENCODERS[middle](ENCODERS[inner](FAKE_ACCESS_KEY)))
        texts.append(f"\N{GRINNING FACE} see {encoded} here")
    for doc_id, spans in scan_secrets(documents(spark, enumerate(texts))).collect():
        assert spans == [
            ("access", 6, len(texts[doc_id]) - 5, [*sum(encoding_chains[doc_id], ())])
        ]


@pytest.mark.parametrize(
    ("text", "secret"),
    [
        ("?q=caf%C3%A9&token%3Dnot%2Fa%2Freal%2Fone&x=1", "not%2Fa%2Freal%2Fone"),
        ("pass&#119;ord&#x3D; not\\x61realone!", "not\\x61realone"),
        ("to\N{ZERO WIDTH SPACE}ken\N{FULLWIDTH COLON}notarealone", "notarealone"),
        (
            "a " + base64.urlsafe_b64encode(b"???secret = notareal1 ok").decode(),
            "bm90YXJlYWwx",
        ),
    ],
)
def test_span_covers_only_the_encoded_secret(text, secret):
    assert [text[start:end] for _, start, end, _ in findings(text)] == [secret]


@pytest.mark.parametrize(
    "path", ["", "c/", "cb/", "cbs/", "a_", "ab-", "state", "w6nDqQ/"]
)
@pytest.mark.parametrize(
    "encodings", [names for names in ENCODERS if "base64" in names]
)
def test_detects_base64_secret_after_any_path_prefix(path, encodings):
    prefix = f"https://example.com/{path}"
    encoded = ENCODERS[encodings](FAKE_ACCESS_KEY)
    assert findings(prefix + encoded) == [
        ("access", len(prefix), len(prefix + encoded), encodings)
    ]


def test_each_encoded_path_segment_gets_its_own_span():
    encoding_chains = [("base64", "gzip"), ("base64", "bzip2"), ("base64",)]
    segments = [
        ENCODERS[chain](FAKE_ACCESS_KEY).rstrip("=") for chain in encoding_chains
    ]
    text = "https://example.com/cb/" + "/".join(segments)
    assert [text[start:end] for _, start, end, _ in findings(text)] == segments


def test_spurious_magic_bytes_do_not_mask_secrets():
    # Crafted to look like a zlib stream that is truncated in the middle of the assignment.
    encoded = base64.b64encode(b"token=notarealx\x01\x01\xff\x00\x00\xffrest").decode()
    assert findings(encoded) == [("assign", 8, 20, ("base64",))]


def test_detects_secret_across_wrapped_base64_lines():
    text = base64.encodebytes(f"{'word ' * 10}{FAKE_ACCESS_KEY} end".encode()).decode()
    assert findings(text) == [("access", 0, len(text) - 1, ("base64",))]


def test_reports_every_encoded_and_plaintext_occurrence():
    encoded = ENCODERS["base64",](FAKE_PASSWORD_LINE)
    spans = findings(f"{encoded} {FAKE_PASSWORD_LINE} %20 {encoded}")
    assert [encodings for *_, encodings in spans] == [("base64",), (), ("base64",)]


def test_decoding_depth_is_unlimited():
    kind, *_, encodings = findings("token%" + "25" * 99 + "3Dnotarealone")[-1]
    assert (kind, encodings) == ("assign", ("url",) * 100)


def test_cyclic_decoding_terminates(monkeypatch):
    monkeypatch.setattr(layers, "_percent_character", {"%41": "%42", "%42": "%41"}.get)
    assert findings(f"%41 {FAKE_ACCESS_KEY}") == [
        ("access", 4, 4 + len(FAKE_ACCESS_KEY), ())
    ]


def test_decompression_bomb_is_reported_without_masking_adjacent_secret():
    bomb = ENCODERS["base64", "bzip2"](" " * 5_000_000)
    spans = findings(f"{bomb} {ENCODERS['base64', 'gzip'](FAKE_ACCESS_KEY)}")
    assert [span[:2] for span in spans] == [("unscanned", 0), ("access", len(bomb) + 1)]
