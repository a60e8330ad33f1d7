"""Test graph search on synthetic embeddings against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from ebbline.llm.embedding_dedup import GraphSearch
from ebbline.runtime import create_local_dataframe
from tests.comparing import to_pandas
from tests.llm.corpora import reference_connected_components, with_conflicting_columns


def embeddings(spark, rows):
    column_types = {"vec_id": "bigint", "embedding": "array<double>"}
    return with_conflicting_columns(create_local_dataframe(spark, rows, column_types))


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Singletons, pairs on both sides of the threshold, a dense cluster, and exact duplicates."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(1200, 32))
    perturbed = base[:600] + 0.31 * rng.normal(size=(600, 32))
    cluster = base[-1] + 0.05 * rng.normal(size=(900, 32))
    return rng.permutation(
        np.vstack([base, perturbed, cluster, np.tile(base[0], (40, 1))])
    )


def brute_force_dedup(vectors: np.ndarray) -> tuple[np.ndarray, list[int]]:
    adjacency = units(vectors) @ units(vectors).T >= 0.95
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return adjacency.sum(axis=1) - 1, list(roots.values())


def test_search_has_high_recall_and_no_false_positives(spark_at_scale, vectors):
    result = GraphSearch().near_duplicates(
        embeddings(spark_at_scale, enumerate(vectors.tolist()))
    )
    actual, (degrees, roots) = to_pandas(result.vectors, "vec_id"), brute_force_dedup(
        vectors
    )
    assert (actual.n_links <= degrees).all() and (actual.n_links == degrees)[
        degrees > 10
    ].all()
    assert (degrees == 1).sum() > 500 and actual.n_links[degrees == 1].mean() >= 0.98
    assert (actual.component_id == roots).mean() >= 0.99
    assert (actual.kept == (actual.component_id == actual.index)).all()
    assert to_pandas(result.audits).recall.min() >= 0.95


def test_beam_width_increases_until_recall_audit_passes(spark, vectors):
    search = GraphSearch(degree=3, build_beam=4, beam=4, shard_rows=1400, min_shards=1)
    result = search.near_duplicates(embeddings(spark, enumerate(vectors.tolist())))
    audits, (degrees, _) = to_pandas(result.audits), brute_force_dedup(vectors)
    assert len(audits) == 4 and audits.beam.min() > 4 and audits.recall.min() >= 0.95
    assert to_pandas(result.vectors, "vec_id").n_links[degrees == 1].mean() >= 0.9


def test_shard_falls_back_to_exact_search_when_all_audits_fail(spark, vectors):
    search = GraphSearch(min_recall=2, max_beam=16)
    result = search.near_duplicates(
        embeddings(spark, enumerate(vectors[:900].tolist()))
    )
    actual, (degrees, roots) = to_pandas(result.vectors, "vec_id"), brute_force_dedup(
        vectors[:900]
    )
    assert list(actual.n_links) == list(degrees) and list(actual.component_id) == roots


def test_float_vectors_are_compared_in_double_precision(spark):
    double_df = embeddings(spark, [(0, [1.0, 0.0]), (1, [3.0, 1.0])])
    float_df = double_df.selectExpr(
        "vec_id", "CAST(embedding AS ARRAY<FLOAT>) AS embedding"
    )
    for margin, expected_links in ((-1e-12, 1), (1e-12, 0)):
        result_df = (
            GraphSearch(threshold=3 / math.sqrt(10) + margin)
            .near_duplicates(float_df)
            .vectors
        )
        assert [row.n_links for row in result_df.collect()] == [
            expected_links,
            expected_links,
        ]


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]] * 2
    duplicates = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e200, 2e200]),
        (22, [1e-200, 2e-200]),
    ]
    unmatched = [
        (None, [1.0, 2.0]),
        (23, [1.0, 2.0, 0.0]),
        (24, [-1.0, -2.0]),
        (25, [3.0]),
    ]
    vectors_df = embeddings(spark, [*enumerate(invalid), *duplicates, *unmatched])
    expected = [
        (vec_id, 0, vec_id, True) for vec_id, _ in [*enumerate(invalid), *unmatched]
    ]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicates]
    assert Counter(
        GraphSearch().near_duplicates(vectors_df).vectors.collect()
    ) == Counter(expected)
    assert GraphSearch().near_duplicates(vectors_df.limit(0)).vectors.collect() == []
