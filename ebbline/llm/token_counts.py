"""Word-level tokenization and exact corpus token counts.

A token is either an ASCII-lowercased word followed by one space, or a newline marking end of text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.batches import CHUNK_SIZE, Ragged, chunks
from ebbline.llm.texts import sanitize_texts

SPACE, END = b" \n"

_FLUSH_THRESHOLD_BYTES = 1 << 24


def to_token_bytes(texts: pa.Array) -> Ragged:
    """Normalize each text into the concatenated bytes of its tokens."""
    lowercased = pc.ascii_lower(texts).cast(pa.string())
    terminated = Ragged.of_bytes(pc.binary_join_element_wise(lowercased, "\n", " "))
    is_space = (terminated.values == SPACE) | (
        terminated.values - np.uint8(0x09) <= 0x0D - 0x09
    )
    values = np.maximum(terminated.values, is_space.view(np.uint8) * np.uint8(SPACE))
    keep_mask = ~(is_space & np.roll(is_space, 1))
    values[terminated.bounds[1:] - 1], keep_mask[terminated.bounds[1:] - 1] = END, True
    values = values[keep_mask]
    return Ragged(values, np.append(0, np.flatnonzero(values == END) + 1))


def split_tokens(texts: Ragged) -> tuple[pa.Array, np.ndarray]:
    """Split ``to_token_bytes`` output into a flat token array and each text's offsets into it."""
    offsets = np.append(
        0, np.flatnonzero((texts.values == SPACE) | (texts.values == END)) + 1
    )
    return Ragged(texts.values, offsets).to_binary(), np.searchsorted(
        offsets, texts.bounds
    )


def compute_token_counts(documents: DataFrame) -> DataFrame:
    """Return the corpus-wide ``count`` of each ``token``, pre-aggregating before the shuffle."""

    def merge_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_token = pa.Table.from_batches(buffer).group_by("token", use_threads=False)
        sums = by_token.aggregate([("count", "sum")])
        return sums.rename_columns({"count_sum": "count"}).to_batches(1 << 16)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in chunks(batches, 4 * CHUNK_SIZE):
            tokens, _ = split_tokens(to_token_bytes(chunk["text"]))
            buffer.append(
                pa.record_batch(
                    tokens.value_counts().flatten(), names=["token", "count"]
                )
            )
            if sum(batch.nbytes for batch in buffer) >= _FLUSH_THRESHOLD_BYTES:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = sanitize_texts(documents).mapInArrow(
        count_tokens, "token binary, count bigint"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
