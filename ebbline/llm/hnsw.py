"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin 2018).

Inserts and searches are batched, so that each step is one vectorized operation. Vectors must have
unit length and be in random order; each layer contains a prefix of the nodes in the layer below.
"""

from dataclasses import dataclass

import numpy as np

from ebbline.llm.batches import positions_within_runs

NO_NODE = -1
SEARCH_BATCH_SIZE = 512

# A beam entry is packed into one integer that sorts by distance. From high bits to low: the
# distance, the node id, and a flag marking the node as not yet expanded.
_EMPTY_ENTRY = np.iinfo(np.int64).max - 1


def _pack_entries(similarities: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    distances = np.maximum(1 - similarities, 0, dtype=np.float32).view(np.int32)
    return distances.astype(np.int64) << 32 | nodes << 1 | 1


@dataclass(frozen=True)
class Graph:
    """An HNSW index: single-precision vectors and per-layer adjacency lists, top layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "Graph":
        """Build the graph, connecting each node to and from ``degree`` earlier nodes per layer."""
        layer_sizes = [len(vectors)]
        while layer_sizes[0] >= 2 * degree:
            layer_sizes.insert(0, layer_sizes[0] // degree)
        graph = cls(vectors.astype(np.float32), [])
        upper_size = 0
        for size in layer_sizes:
            adjacency = np.full((size, 2 * degree), NO_NODE, np.int32)
            inserted = 1
            while inserted < size:
                new_nodes = np.arange(
                    inserted,
                    min(
                        size, inserted + 1 + inserted // 4, inserted + SEARCH_BATCH_SIZE
                    ),
                )
                queries = graph.vectors[new_nodes]
                entry_points = graph._descend(
                    queries, graph.layers if inserted >= upper_size else []
                )
                candidates = graph._walk(adjacency, queries, entry_points, beam_width)
                graph._connect(
                    adjacency,
                    new_nodes,
                    np.hstack([candidates, graph._peers(new_nodes, degree)]),
                    degree,
                )
                inserted += len(new_nodes)
            graph.layers.append(adjacency)
            upper_size = size
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the ``beam_width`` approximate nearest neighbors of each query.

        Results are sorted nearest first and padded with ``NO_NODE``.
        """
        queries = queries.astype(np.float32)
        return self._walk(
            self.layers[-1],
            queries,
            self._descend(queries, self.layers[:-1]),
            beam_width,
        )

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _descend(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        entry_points = np.zeros((len(queries), 1), np.int64)
        for adjacency in layers:
            entry_points = self._walk(adjacency, queries, entry_points, 1)
        return entry_points

    def _walk(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a best-first search in one layer until every node in each beam is expanded."""
        active = np.arange(len(queries))
        stride = len(adjacency) + 1
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        beams[:, :1] = _pack_entries(
            self._similarities(queries, entry_points), entry_points
        )
        # Each query's row starts with a sentinel slot for NO_NODE, which is marked as visited.
        visited = np.zeros(len(queries) * stride, bool)
        visited[::stride] = visited[active * stride + entry_points[:, 0] + 1] = True
        while len(active):
            current = beams[active]
            rows = np.arange(len(active))
            nearest = (current & 1).argmax(axis=1)
            current[rows, nearest] -= 1
            neighbors = adjacency[(current[rows, nearest] & 0xFFFFFFFF) >> 1]
            slots = (active * stride + 1)[:, None] + neighbors
            candidates = _pack_entries(
                self._similarities(queries[active], neighbors), neighbors
            )
            candidates[visited[slots]] = _EMPTY_ENTRY
            visited[slots] = True
            beams[active] = current = np.sort(np.hstack([current, candidates]))[
                :, :beam_width
            ]
            active = active[(current & 1).any(axis=1)]
        return np.where(beams == _EMPTY_ENTRY, NO_NODE, (beams & 0xFFFFFFFF) >> 1)

    def _peers(self, new_nodes: np.ndarray, count: int) -> np.ndarray:
        """Return the nearest earlier nodes in the same batch, which a search cannot reach yet."""
        vectors = self.vectors[new_nodes]
        is_earlier = new_nodes[:, None] > new_nodes
        nearest = np.argsort(np.where(is_earlier, -vectors @ vectors.T, np.inf))[
            :, :count
        ]
        return np.where(
            np.take_along_axis(is_earlier, nearest, 1), new_nodes[nearest], NO_NODE
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbors, preferring those closer to the node than to any already selected."""
        similarities = self._similarities(self.vectors[nodes], candidates)
        similarities[candidates == NO_NODE] = -np.inf
        order = np.argsort(-similarities)
        candidates, similarities = (
            np.take_along_axis(x, order, 1) for x in (candidates, similarities)
        )
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > similarities[:, None, :]
        pruned = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        return np.take_along_axis(
            candidates, np.argsort(pruned, kind="stable")[:, :count], 1
        )

    def _connect(
        self,
        adjacency: np.ndarray,
        new_nodes: np.ndarray,
        candidates: np.ndarray,
        degree: int,
    ) -> None:
        adjacency[new_nodes, :degree] = neighbors = self._diverse(
            new_nodes, candidates, degree
        )
        ranks, rows = np.nonzero(neighbors.T != NO_NODE)
        order = np.argsort(neighbors[rows, ranks], kind="stable")
        targets, counts = np.unique(neighbors[rows, ranks], return_counts=True)
        reverse_edges = np.full((len(targets), degree), NO_NODE)
        target_rows = np.repeat(np.arange(len(targets)), counts)
        columns = positions_within_runs(counts)
        in_bounds = columns < degree
        reverse_edges[target_rows[in_bounds], columns[in_bounds]] = new_nodes[
            rows[order]
        ][in_bounds]

        max_degree = adjacency.shape[1]
        merged = -np.sort(-np.hstack([adjacency[targets], reverse_edges]))
        adjacency[targets] = merged[:, :max_degree]
        overflow_rows = np.flatnonzero(merged[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), SEARCH_BATCH_SIZE):
            batch = overflow_rows[start : start + SEARCH_BATCH_SIZE]
            adjacency[targets[batch]] = self._diverse(
                targets[batch], merged[batch], max_degree
            )
