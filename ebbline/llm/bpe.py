"""Byte-level BPE: encode text to token ids and offsets, and decode ids to bytes."""

import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ebbline.llm.batches import Ragged, broadcast, map_last_column
from ebbline.llm.merging import Vocabulary, parse_ranks
from ebbline.llm.pretokenize import Splitter
from ebbline.llm.texts import sanitize_texts

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str | Path | None = None) -> dict[bytes, int]:
    """Read a rank file, by default from ``TOKENIZER_DIR``. Only the driver needs the file."""
    path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    return parse_ranks(Path(path).read_bytes().splitlines())


def encode(
    documents: DataFrame, ranks: Mapping[bytes, int], round_trip: bool = False
) -> DataFrame:
    """Tokenize rows of ``doc_id`` and ``text`` in a single pass without a shuffle.

    Special token strings are treated as ordinary text. Null and empty texts produce no tokens,
    long texts are not truncated, and invalid UTF-8 is encoded as U+FFFD. Each input row produces
    one output row, including duplicates and rows with a null id. Empty input produces no rows,
    and extra columns are ignored.

    Args:
        ranks: The vocabulary from ``read_ranks``, which is broadcast to executors.
        round_trip: Whether to also decode the ids into a ``decoded`` column in the same pass.

    Returns:
        ``doc_id``, ``ids``, and ``offsets`` (the UTF-8 byte offset at which each token starts).
    """
    tokenizer_bc = broadcast(
        documents.sparkSession, (Splitter.build(), Vocabulary(ranks))
    )

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        splitter, vocabulary = tokenizer_bc.value
        pieces, bounds = splitter.split(texts)
        merged = vocabulary.merge(pieces)
        ids = Ragged(merged.values, merged.bounds[bounds])
        offsets, decoded = _decode_token_ids(vocabulary, ids)
        return (
            [ids.to_lists(), offsets, decoded]
            if round_trip
            else [ids.to_lists(), offsets]
        )

    output_ddl = "ids array<int>, offsets array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return map_last_column(sanitize_texts(documents, "doc_id"), tokenize, output_ddl)


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into token ``offsets`` and ``decoded`` bytes.

    The output is binary because a token sequence may end mid-character. Null lists are treated as
    empty and null ids are skipped. An out-of-vocabulary id raises an error.
    """
    vocabulary_bc = broadcast(encoded.sparkSession, Vocabulary(ranks))
    return map_last_column(
        encoded.selectExpr("doc_id", "array_compact(ids) AS ids"),
        lambda ids: _decode_token_ids(vocabulary_bc.value, Ragged.of_lists(ids)),
        "offsets array<int>, decoded binary",
    )


def _decode_token_ids(vocabulary: Vocabulary, ids: Ragged) -> tuple[pa.Array, pa.Array]:
    tokens = vocabulary.spell(ids.values)
    bounds = tokens.bounds[ids.bounds]
    offsets = (tokens.bounds[:-1] - np.repeat(bounds[:-1], ids.lengths)).astype(
        np.int32
    )
    return (
        Ragged(offsets, ids.bounds).to_lists(),
        Ragged(tokens.values, bounds).to_binary(),
    )
