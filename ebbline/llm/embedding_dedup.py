"""Near-duplicate detection for embeddings, using one HNSW index per shard with recall audits."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
)

from ebbline.llm.batches import Ragged
from ebbline.llm.components import connected_components, union_sets
from ebbline.llm.hnsw import NO_NODE, SEARCH_BATCH_SIZE, Graph
from ebbline.operators.sampling import SEED
from ebbline.runtime import stored

Pairs = tuple[np.ndarray, np.ndarray]

_VALID_VECTOR_CONDITION = """exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_SEARCH_RESULT_SCHEMA = """node bigint, root bigint, partners bigint,
    queried bigint, searched bigint, beam bigint, recall double"""
_SCAN_BATCH_SIZE = 64
_MAX_TASKS = 1 << 16


class NearDuplicates(NamedTuple):
    """Per-vector results, plus the beam width and recall of each search that found matches."""

    vectors: DataFrame
    audits: DataFrame


def _normalize_rows(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix = Ragged.of_lists(vectors).values.reshape(len(vectors), -1).astype(float)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class _Shard:
    """A shard's double-precision unit vectors and their HNSW graph."""

    number: int
    units: np.ndarray
    graph: Graph
    threshold: float

    def scan(self, queries: np.ndarray, query_indices: np.ndarray) -> Iterator[Pairs]:
        """Yield all matches for the selected queries by brute force, one batch at a time."""
        for start in range(0, len(query_indices), _SCAN_BATCH_SIZE):
            batch = query_indices[start : start + _SCAN_BATCH_SIZE]
            rows, nodes = np.nonzero(queries[batch] @ self.units.T >= self.threshold)
            yield batch[rows], nodes

    def search(self, queries: np.ndarray, beam_width: int) -> tuple[Pairs, np.ndarray]:
        """Return the verified matches from the graph search and a mask of saturated queries.

        A query is saturated if matches fill its beam, or if its beam ends inside a cluster of near
        duplicates, which may have evicted better search paths. It then needs a brute-force scan.
        """
        results = []
        for start in range(0, len(queries), SEARCH_BATCH_SIZE):
            batch = queries[start : start + SEARCH_BATCH_SIZE]
            nodes = self.graph.search(batch, beam_width)
            cosines = np.column_stack(
                [np.vecdot(self.units[column], batch) for column in nodes.T]
            )
            is_match = (cosines >= self.threshold) & (nodes != NO_NODE)
            ends_in_cluster = (
                np.vecdot(*self.units[nodes[:, [-1, -1 - beam_width // 4]].T])
                >= self.threshold
            )
            saturated = is_match[:, -1] | ends_in_cluster & (nodes[:, -1] != NO_NODE)
            results.append(
                (start + np.nonzero(is_match)[0], nodes[is_match], saturated)
            )
        rows, nodes, saturated = map(np.concatenate, zip(*results, strict=True))
        return (rows, nodes), saturated

    def recall(self, queries: np.ndarray, beam_width: int) -> float:
        """Return the mean recall over the queries that have at least one true match."""
        scanned_rows = (rows for rows, _ in self.scan(queries, np.arange(len(queries))))
        expected = sum(
            np.bincount(rows, minlength=len(queries)) for rows in scanned_rows
        )
        (rows, _), saturated = self.search(queries, beam_width)
        retrieved = np.where(
            saturated, expected, np.bincount(rows, minlength=len(queries))
        )
        return (
            float(np.mean(retrieved[expected > 0] / expected[expected > 0]))
            if expected.any()
            else 1.0
        )

    def probes(self, count: int, rng: np.random.Generator) -> np.ndarray:
        """Generate worst-case queries by rotating shard vectors to just within the threshold."""
        base_vectors = rng.choice(self.units, count)
        orthogonal = rng.normal(size=base_vectors.shape)
        orthogonal -= base_vectors * np.vecdot(orthogonal, base_vectors)[:, None]
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        cosine = min(self.threshold + 1e-6, 1)
        return cosine * base_vectors + math.sqrt(1 - cosine**2) * orthogonal


@dataclass(frozen=True)
class GraphSearch:
    """Settings for the sharded near-duplicate search.

    Every vector is queried against every shard, so the cost is the number of distinct vectors
    times the number of shards. Make shards as large as task memory allows; each task loads two.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to match.
        shard_rows: Upper bound on the average number of distinct vectors per shard.
        min_shards: Minimum number of shards, so that a small table is still indexed in parallel.
        degree: Number of neighbors selected for a new node in each of its layers.
        build_beam: Beam width used to find those neighbors.
        beam: Initial search beam width. It doubles until the recall audit passes.
        max_beam: Maximum beam width before falling back to a brute-force scan of the shard.
        min_recall: Recall required in one search direction. Each pair is searched from both ends.
        audit_queries: Number of real queries, and of probes, that an audit checks by brute force.
    """

    threshold: float = 0.95
    shard_rows: int = 50_000
    min_shards: int = 3
    degree: int = 16
    build_beam: int = 48
    beam: int = 16
    max_beam: int = 512
    min_recall: float = 0.95
    audit_queries: int = 256
    seed: int = SEED

    def near_duplicates(self, embeddings: DataFrame) -> NearDuplicates:
        """Group near-duplicate rows (integer ``vec_id``, ``embedding``) into connected components.

        Identical vectors are deduplicated before indexing. Cosine similarities are verified in
        double precision. Tasks count matches and emit only a spanning forest, never all pairs.

        A vector has no matches if it has no id, is null, empty or zero, or contains a null or
        non-finite element. Vectors of different dimensions never match. Duplicate rows match each
        other, and rows with the same id share a component. Empty input returns no rows, and other
        columns are ignored.

        Returns:
            One row per input row, with ``vec_id``, ``n_links`` (the number of other rows matched
            directly), ``component_id`` (the smallest reachable id) and ``kept`` (whether the row
            has that id).
        """
        # Shuffle single-precision vectors as they are, and upcast them only inside the tasks.
        typed_df = embeddings.selectExpr(
            "bigint(vec_id) AS vec_id", "embedding AS vector"
        )
        if dict(typed_df.dtypes)["vector"] != "array<float>":
            typed_df = typed_df.withColumn(
                "vector", col("vector").cast("array<double>")
            )
        key_expr = f"IF(vec_id IS NOT NULL AND {_VALID_VECTOR_CONDITION}, unhex(sha2(string(vector), 256)), NULL)"
        keyed_df = typed_df.withColumn("key", expr(key_expr))
        agg_exprs = (
            "min(vec_id) AS first_id",
            "count(*) AS copies",
            "first(vector) AS vector",
        )
        grouped_df = (
            keyed_df.filter("key IS NOT NULL").groupBy("key").agg(*map(expr, agg_exprs))
        )
        distinct_df = stored(
            grouped_df.withColumn("node", monotonically_increasing_id())
        )
        matches_df = self._search_all_shards(
            distinct_df.select("key", "node", "copies", "vector")
        )

        ids_df = distinct_df.select("node", "first_id")
        edges_df = matches_df.join(ids_df, "node").join(
            ids_df.toDF("root", "root_id"), "root"
        )
        components_df = connected_components(edges_df.select("first_id", "root_id"))
        match_counts_df = matches_df.groupBy("node").agg(
            F.sum("partners").alias("partners")
        )
        key_results_df = (
            distinct_df.join(match_counts_df, "node", "left")
            .join(
                components_df.withColumnRenamed("node", "first_id"), "first_id", "left"
            )
            .selectExpr(
                "key",
                "coalesce(partners, 0) + copies - 1 AS n_links",
                "coalesce(component_id, first_id) AS smallest",
            )
        )
        vectors_df = keyed_df.join(stored(key_results_df), "key", "left").selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(smallest, vec_id) AS component_id",
            "coalesce(smallest = vec_id, true) AS kept",
        )
        audits_df = matches_df.select(
            "queried", "searched", "beam", "recall"
        ).distinct()
        return NearDuplicates(vectors_df, audits_df)

    def _search_all_shards(self, distinct_df: DataFrame) -> DataFrame:
        num_shards = max(
            self.min_shards, math.ceil(distinct_df.count() / self.shard_rows)
        )
        sharded_df = distinct_df.selectExpr(
            "*",
            "size(vector) AS dimension",
            f"pmod(xxhash64(key), {num_shards}) AS shard",
        )
        schema = f"{sharded_df.drop('key').schema.toNullable().toDDL()}, place bigint, links array<int>"
        index_df = _apply_per_group(
            sharded_df, ["dimension", "shard"], num_shards, self._index, schema
        )
        paired_df = index_df.withColumn(
            "other", expr(f"explode(sequence(0L, {num_shards - 1}))")
        )
        pair_columns = {
            "first": least("shard", "other"),
            "second": greatest("shard", "other"),
        }
        keys = ["dimension", *pair_columns]
        num_pairs = math.comb(num_shards + 1, 2)
        return stored(
            _apply_per_group(
                paired_df.withColumns(pair_columns),
                keys,
                num_pairs,
                self._meet,
                _SEARCH_RESULT_SCHEMA,
            )
        )

    def _index(self, table: pa.Table) -> pa.Table:
        """Index a shard, returning its rows in node order with neighbors, bottom layer first."""
        table = table.sort_by("key")
        layers = Graph.build(
            _normalize_rows(table["vector"]), self.degree, self.build_beam
        ).layers[::-1]
        node_ids = np.concatenate([np.arange(len(layer)) for layer in layers])
        adjacency = np.vstack(layers)[np.argsort(node_ids, kind="stable")]
        neighbors = Ragged.of_lengths(
            adjacency.ravel(), np.bincount(node_ids) * adjacency.shape[1]
        )
        indexed = table.drop_columns("key").append_column(
            "place", [np.arange(len(table))]
        )
        return indexed.append_column("links", neighbors.to_lists())

    def _open(self, table: pa.Table) -> _Shard:
        unit_vectors = _normalize_rows(table["vector"])
        neighbors = Ragged.of_lists(table["links"])
        max_degree = 2 * self.degree
        adjacency = neighbors.values.reshape(-1, max_degree)
        layer_counts = neighbors.lengths // max_degree
        offsets = neighbors.bounds[:-1] // max_degree
        layers = [
            adjacency[offsets[layer_counts > level] + level]
            for level in range(layer_counts.max())
        ]
        graph = Graph(unit_vectors.astype(np.float32), layers[::-1])
        return _Shard(table["shard"][0].as_py(), unit_vectors, graph, self.threshold)

    def _audited_search(
        self, source: _Shard, target: _Shard
    ) -> tuple[Pairs, np.ndarray, dict]:
        """Search with the smallest beam width that passes the recall audit."""
        rng = np.random.default_rng([self.seed, source.number, target.number])
        real_queries = rng.choice(source.units, self.audit_queries)
        sample = np.vstack([real_queries, target.probes(self.audit_queries, rng)])
        audit = {"queried": source.number, "searched": target.number}
        beam_width = self.beam
        while beam_width <= self.max_beam:
            if (recall := target.recall(sample, beam_width)) >= self.min_recall:
                return *target.search(source.units, beam_width), audit | {
                    "beam": beam_width,
                    "recall": recall,
                }
            beam_width *= 2
        empty = np.empty(0, int)
        scan_all = np.ones(len(source.units), bool)
        return (
            (empty, empty),
            scan_all,
            audit | {"beam": len(target.units), "recall": 1.0},
        )

    def _meet(self, table: pa.Table) -> pa.Table:
        """Search a pair of shards against each other, or a single shard against itself."""
        table = table.sort_by([("shard", "ascending"), ("place", "ascending")])
        _, offsets, shard_indices, sizes = np.unique_all(table["shard"].to_numpy())
        shards = [
            self._open(table.slice(*extent))
            for extent in zip(offsets, sizes, strict=True)
        ]
        results = map(self._audited_search, shards, shards[::-1])
        matches, saturated, audits = zip(*results, strict=True)

        copies = table["copies"].to_numpy()
        match_counts = np.zeros(len(table), np.int64)
        roots = np.arange(len(table))
        for left, right in _iter_unique_edges(shards, offsets, matches, saturated):
            np.add.at(match_counts, left, copies[right])
            np.add.at(match_counts, right, copies[left])
            union_sets(roots, left, right)
        columns = {
            "node": table["node"],
            "root": table["node"].take(roots),
            "partners": match_counts,
        }
        columns |= {
            name: np.take([audit[name] for audit in audits], shard_indices)
            for name in audits[0]
        }
        return pa.table(columns).filter(match_counts > 0)


def _apply_per_group(
    df: DataFrame,
    keys: list[str],
    num_groups: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` per group, repartitioning so the small, CPU-heavy groups are not coalesced."""
    grouped = df.repartition(min(8 * num_groups, _MAX_TASKS), *keys).groupBy(*keys)
    return grouped.applyInArrow(lambda group: func(group), schema)


def _iter_unique_edges(
    shards: list[_Shard],
    offsets: np.ndarray,
    matches: tuple[Pairs, ...],
    saturated: tuple[np.ndarray, ...],
) -> Iterator[Pairs]:
    """Yield deduplicated edges as row indices into the concatenated shards.

    Edges with a saturated endpoint come from a brute-force scan, the rest from the graph search.
    """
    scanned = np.concatenate(saturated)
    graph_edges = []
    for source_idx, source in enumerate(shards):
        target_idx = len(shards) - 1 - source_idx
        for queries, nodes in shards[target_idx].scan(
            source.units, np.flatnonzero(saturated[source_idx])
        ):
            left = offsets[source_idx] + queries
            right = offsets[target_idx] + nodes
            is_canonical = ~scanned[right] | (left < right)
            yield left[is_canonical], right[is_canonical]
        graph_edges.append(
            np.column_stack(matches[source_idx]) + offsets[[source_idx, target_idx]]
        )
    left, right = np.unique(np.sort(np.vstack(graph_edges)), axis=0).T
    unscanned = (left != right) & ~scanned[left] & ~scanned[right]
    yield left[unscanned], right[unscanned]
