"""Test exact and SimHash deduplication and connected components against brute-force references."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import length

from ebbline.llm import simhash
from ebbline.llm.components import connected_components
from ebbline.llm.exact_dedup import exact_duplicates
from ebbline.llm.tables import select_kept_documents
from ebbline.runtime import create_local_dataframe
from tests.comparing import physical_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    folded,
    generate_text,
    reference_connected_components,
    split_words,
)


def reference_exact_dedup(rows, select_id, normalise) -> Counter:
    results = Counter()
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if normalise(other_text) == normalise(text)
        ]
        canonical_id = select_id(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256(normalise(text)).hexdigest()
        results[
            doc_id, canonical_id, len(group_ids), doc_id == canonical_id, digest
        ] += 1
    return results


def test_exact_dedup_keeps_smallest_id(spark):
    result_df = exact_duplicates(documents(spark, EDGE_CASE_DOCUMENTS))
    assert Counter(result_df.collect()) == reference_exact_dedup(
        EDGE_CASE_DOCUMENTS, min, lambda text: (text or "").encode()
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(result_df))


def test_hash_collisions_do_not_merge_distinct_texts(spark_at_scale):
    docs_df = documents(spark_at_scale, EDGE_CASE_DOCUMENTS)
    result_df = exact_duplicates(
        docs_df, "largest", True, lambda content: length(content) % 2
    )
    assert Counter(result_df.collect()) == reference_exact_dedup(
        EDGE_CASE_DOCUMENTS, max, folded
    )


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_select_kept_documents_deduplicates_and_preserves_schema(request, session):
    docs_df = documents(
        request.getfixturevalue(session), [(1, "a"), (1, "a"), (2, "a"), (None, "b")]
    )
    deduped_df = select_kept_documents(docs_df, exact_duplicates(docs_df))
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(deduped_df.select("doc_id", "text").collect()) == {
        (1, "a"): 1,
        (None, "b"): 1,
    }


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(text)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def make_near_duplicate_chains() -> list[tuple[int, str]]:
    """Build chains of near-duplicate texts by replacing one word at each step."""
    rng, texts = random.Random(0), []
    for chain_index in range(4):
        words = generate_text(chain_index + 20, 300).split()
        for _ in range(30):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    return list(zip(rng.sample(range(100, 900), len(texts)), texts, strict=True))


@pytest.mark.parametrize(("size", "radius", "task_rows"), [(3, 2, 1000), (5, 4, 30)])
def test_simhash_clusters_match_brute_force(
    spark_at_scale, monkeypatch, size, radius, task_rows
):
    monkeypatch.setattr(simhash, "_PANEL_ROWS", 64)
    rows = [*EDGE_CASE_DOCUMENTS, *make_near_duplicate_chains()]
    hash_by_text = {text: fingerprint(text, size) for _, text in rows}
    hash_by_id = {
        doc_id: hash_by_text[text] for doc_id, text in rows if doc_id is not None
    }
    pairs = itertools.combinations(hash_by_id, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (hash_by_id[a] ^ hash_by_id[b]).bit_count() <= radius
    ]
    root_by_hash = {
        hash_by_id[node]: root
        for node, root in reference_connected_components(hash_by_id, edges).items()
    }
    assert 10 < len(set(root_by_hash.values())) < len(root_by_hash) - 10

    result_df = simhash.simhash_duplicates(
        documents(spark_at_scale, rows), size, radius, task_rows
    )
    assert Counter(
        (i, bits % 2**64, root, kept) for i, bits, root, kept in result_df.collect()
    ) == (
        Counter(
            (
                i,
                hash_by_text[t],
                root_by_hash.get(hash_by_text[t]),
                root_by_hash.get(hash_by_text[t]) == i,
            )
            for i, t in rows
        )
    )


def test_tile_pruning_misses_no_close_pairs():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 1500, np.uint64)
    flip_masks = np.uint64(1) << rng.integers(0, 64, (2, 1500), np.uint64)
    hashes = np.concatenate([hashes, hashes ^ flip_masks[0] ^ flip_masks[1]])
    tile_results = list(simhash.find_close_pairs(hashes, 2))
    actual = {
        frozenset(pair)
        for indices in tile_results
        for pair in zip(*indices, strict=True)
    }
    assert actual == {
        *map(frozenset, np.argwhere(np.bitwise_count(hashes[:, None] ^ hashes) <= 2))
    }
    assert len(tile_results) < 0.7 * 12 * 13 / 2


def test_connected_components_on_chain_and_star_graphs(spark_at_scale):
    ids = random.Random(1).sample(range(300), 300)
    edges = [
        *itertools.pairwise(ids[:100]),
        *((ids[100], leaf) for leaf in ids[100:250]),
    ] * 2
    edges_df = create_local_dataframe(
        spark_at_scale, edges, {"a": "bigint", "b": "bigint"}
    )
    expected = {
        node: root
        for node, root in reference_connected_components(ids, edges).items()
        if node != root
    }
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())


@pytest.mark.parametrize("operator", [exact_duplicates, simhash.simhash_duplicates])
def test_empty_input_returns_no_duplicates(spark, operator):
    assert operator(documents(spark, [])).collect() == []
