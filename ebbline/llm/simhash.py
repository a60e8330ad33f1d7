"""Near-duplicate detection with SimHash (Charikar 2002) and exact, tiled fingerprint comparison."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from ebbline.llm.batches import Ragged, map_last_column
from ebbline.llm.components import connected_components, union_sets
from ebbline.llm.texts import lowercase_ascii, text_or_empty, words
from ebbline.runtime import stored

BITS = 64
_TILE = 256
_PANEL_ROWS = 16 * _TILE
_HASHES_AT_ONCE = 1 << 16


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and signed 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the word shingles' XXH64 hashes. ASCII letters
    are lowercased first. A text with fewer than ``shingle_words`` words forms a single shingle,
    and a text with no words has fingerprint 0.
    """
    starts = f"sequence(1, greatest(size(words) - {shingle_words - 1}, 1))"
    shingle = f"array_join(slice(words, start, {shingle_words}), ' ')"
    hashes = f"IF(size(words) = 0, array(), transform({starts}, start -> xxhash64({shingle})))"
    tokenized = documents.select(
        "doc_id", words(lowercase_ascii(text_or_empty())).alias("words")
    )
    hashed = tokenized.selectExpr("doc_id", f"{hashes} AS hashes")
    return map_last_column(
        hashed, _compute_majority_bits, "fingerprint bigint", _HASHES_AT_ONCE
    )


def _compute_majority_bits(lists: pa.Array) -> list[np.ndarray]:
    hashes = Ragged.of_lists(lists)
    fingerprints = np.zeros(len(hashes), np.int64)
    for bit in range(BITS):
        votes = hashes.sums(hashes.values >> bit & 1)
        fingerprints |= (2 * votes > hashes.lengths).astype(np.int64) << bit
    return [fingerprints]


def simhash_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    task_rows: int = 1 << 15,
) -> DataFrame:
    """Cluster (``doc_id``, ``text``) rows into connected components of near duplicates.

    Two rows are connected if their fingerprints are within Hamming distance ``radius``.
    Fingerprints are deduplicated first, regardless of frequency, then hashed into buckets of a few
    thousand so that every matching pair shares a bucket. Each bucket is sorted by popcount and
    split into tiles. Tile pairs are compared using XOR and popcount, skipping those whose
    popcounts differ by more than the radius. There are no false negatives.

    Null and empty texts have fingerprint 0 and are matched normally. Long texts are not truncated.
    Duplicate rows get the same result, and rows with the same id form one node. A row with a null
    id takes the component of an identical fingerprint, or null if there is none. Empty input
    produces no rows, and extra columns are ignored.

    Args:
        task_rows: Row count above which a skewed bucket is split across multiple tasks.

    Returns:
        One row per input row with ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id
        in the component) and ``kept`` (whether the row has that id).
    """
    if shingle_words < 1 or not 0 <= radius < BITS:
        raise ValueError(
            f"shingles need a word, and the radius must lie from 0 to {BITS - 1}"
        )
    fingerprints = stored(compute_fingerprints(documents, shingle_words))
    with_ids = fingerprints.filter("doc_id IS NOT NULL")
    nodes = stored(with_ids.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    edge_schema = nodes.selectExpr("node", "node AS root").schema
    edges = (
        _split_skewed_buckets(_bucket_by_band(nodes, radius), task_rows)
        .groupBy("panel", "first", "second")
        .applyInArrow(lambda bucket: _find_spanning_edges(bucket, radius), edge_schema)
    )
    labelled = nodes.join(connected_components(edges), "node", "left")
    components = labelled.selectExpr(
        "fingerprint", "coalesce(component_id, node) AS component_id"
    )
    return fingerprints.join(stored(components), "fingerprint", "left").selectExpr(
        "doc_id", "fingerprint", "component_id", "doc_id <=> component_id AS kept"
    )


def _bucket_by_band(nodes: DataFrame, radius: int) -> DataFrame:
    """Bucket by each of ``radius + 1`` bit bands; a matching pair shares at least one band."""
    num_buckets = nodes.count() * (radius + 1) // _PANEL_ROWS + 1
    band_offsets = [BITS * band // (radius + 1) for band in range(radius + 2)]
    bucket_ids = []
    for start, stop in pairwise(band_offsets):
        band = shiftrightunsigned(
            shiftleft("fingerprint", start), BITS - (stop - start)
        )
        bucket_ids.append(pmod(xxhash64(lit(start), band), lit(num_buckets)))
    return nodes.withColumn("panel", explode(array_distinct(array(*bucket_ids))))


def _split_skewed_buckets(bucketed: DataFrame, task_rows: int) -> DataFrame:
    """Split large buckets into parts and replicate each row to every pair involving its part."""
    part_counts = bucketed.groupBy("panel").agg(
        expr(f"ceil(count(*) / {task_rows}) AS parts")
    )
    return (
        bucketed.join(stored(part_counts.filter("parts > 1")), "panel", "left")
        .fillna(1, ["parts"])
        .withColumn("part", expr("pmod(xxhash64(fingerprint), parts)"))
        .withColumn("other", expr("explode(sequence(0L, parts - 1))"))
        .withColumns(
            {"first": least("part", "other"), "second": greatest("part", "other")}
        )
        .select("panel", "first", "second", "fingerprint", "node")
    )


def _find_spanning_edges(bucket: pa.Table, radius: int) -> pa.Table:
    """Return a forest connecting the bucket's matching pairs, with at most one edge per row."""
    fingerprints = bucket["fingerprint"].to_numpy().view(np.uint64)
    roots = np.arange(len(fingerprints))
    for left, right in find_close_pairs(fingerprints, radius):
        union_sets(roots, left, right)
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.table(
        {
            "node": bucket["node"].take(non_roots),
            "root": bucket["node"].take(roots[non_roots]),
        }
    )


def find_close_pairs(
    fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs within Hamming distance ``radius`` for each candidate tile pair."""
    popcounts = np.bitwise_count(fingerprints).astype(int)
    order = np.argsort(popcounts, kind="stable")
    tiles = [order[start : start + _TILE] for start in range(0, len(order), _TILE)]
    for i, left_tile in enumerate(tiles):
        for right_tile in tiles[i:]:
            if popcounts[right_tile[0]] - popcounts[left_tile[-1]] > radius:
                break
            distances = np.bitwise_count(
                fingerprints[left_tile, None] ^ fingerprints[right_tile]
            )
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), len(right_tile)
            )
            yield left_tile[rows], right_tile[columns]
