"""Test pre-tokenization against the reference regex and BPE encoding against tiktoken."""

from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from ebbline.llm import bpe
from ebbline.llm.batches import Ragged
from ebbline.llm.merging import Vocabulary
from ebbline.llm.pretokenize import Splitter
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = (
    "'''   strevmldS\n\t\x1c\x85\xa0\xe9\xbd7.!\x00"
    "\N{COMBINING ACUTE ACCENT}\N{IDEOGRAPHIC SPACE}\N{HIRAGANA LETTER A}\N{GRINNING FACE}"
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def splitter():
    return Splitter.build()


def make_tiktoken_encoding(ranks, pattern=PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=25), max_size=4))
def test_splitter_matches_reference_regex(splitter, texts):
    pieces, offsets = splitter.split(pa.array(texts, pa.string()))
    actual = [piece.decode() for piece in pieces.to_binary().to_pylist()]
    assert [actual[start:end] for start, end in pairwise(offsets)] == [
        regex.findall(PATTERN, text) for text in texts
    ]


def test_merge_matches_tiktoken_for_short_long_and_cached_pieces(ranks):
    vocabulary = Vocabulary(ranks)
    reference = make_tiktoken_encoding(ranks, "(?s).+")
    runs = st.tuples(
        st.text("aaeeth =\xe9", min_size=1, max_size=12), st.integers(1, 12)
    )

    @settings(max_examples=60, deadline=None)
    @given(st.lists(runs.map(lambda run: run[0] * run[1]), max_size=8))
    def assert_matches_reference(pieces):
        for _ in range(2):
            merged = vocabulary.merge(Ragged.of_bytes(pa.array(pieces, pa.string())))
            assert merged.to_lists().to_pylist() == [
                *map(reference.encode_ordinary, pieces)
            ]

    assert_matches_reference()


def test_edge_case_documents_round_trip_with_offsets(spark, ranks):
    rows = [*EDGE_CASE_DOCUMENTS, (13, "<|endoftext|>")]
    reference = make_tiktoken_encoding(ranks)
    expected = Counter()
    for doc_id, text in rows:
        ids = reference.encode_ordinary(text or "")
        *offsets, _ = accumulate(
            map(len, reference.decode_tokens_bytes(ids)), initial=0
        )
        expected[doc_id, str(ids), str(offsets), (text or "").encode()] += 1

    encoded_df = bpe.encode(documents(spark, rows), ranks, round_trip=True)
    actual = Counter(
        (doc_id, str(ids), str(offsets), data)
        for doc_id, ids, offsets, data in encoded_df.collect()
    )
    assert actual == expected
    decoded = Counter(
        (doc_id, str(offsets), data)
        for doc_id, offsets, data in bpe.decode(encoded_df, ranks).collect()
    )
    assert decoded == {
        (doc_id, offsets, data): count
        for (doc_id, _, offsets, data), count in expected.items()
    }
    assert bpe.decode(bpe.encode(documents(spark, []), ranks), ranks).collect() == []


def test_invalid_utf8_encodes_as_replacement_character(spark, ranks):
    # The input is intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert (
        bpe.encode(invalid_df, ranks, True).first().decoded.decode()
        == "a\N{REPLACEMENT CHARACTER}b"
    )


def test_decode_skips_null_ids_and_rejects_unknown_ids(spark, ranks):
    ids_df = spark.sql(
        "FROM VALUES (1, NULL), (2, array(64, NULL)), (3, array(-1)) t(doc_id, ids)"
    )
    assert [row.decoded for row in bpe.decode(ids_df.limit(2), ranks).collect()] == [
        b"",
        b"a",
    ]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        bpe.decode(ids_df, ranks).collect()
