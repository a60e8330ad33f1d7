"""Connected components, computed locally on arrays or distributed over DataFrames."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from ebbline.runtime import stored


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union index pairs in place, so ``roots`` maps each index to the smallest one in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component_id``, the smallest id reachable through ``id_pairs``.

    Component roots are omitted from the output. Each iteration links every node to its smallest
    neighbour, compresses the resulting trees, and contracts the edges onto their roots. The number
    of iterations is logarithmic. No step collects all neighbours of a node or component.
    """
    edges = _canonicalize_edges(id_pairs.toDF("node", "parent"))
    labels = edges.limit(0)
    while not edges.isEmpty():
        roots = _compress_paths(
            stored(edges.groupBy("node").agg(F.min("parent").alias("parent")))
        )
        labels = (
            _replace_with_parents(labels, roots, "parent")
            .drop("moved")
            .unionByName(roots)
        )
        edges = _canonicalize_edges(
            _replace_with_parents(
                _replace_with_parents(edges, roots, "node"), roots, "parent"
            )
        )
    return stored(labels.withColumnRenamed("parent", "component_id"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("greatest(node, parent) AS node", "least(node, parent) AS parent")
    return stored(edges.filter("node != parent").selectExpr(*endpoints).distinct())


def _replace_with_parents(df: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    """Replace the ids in ``column`` with their parents, flagging updated rows as ``moved``."""
    lookup = parents.selectExpr(f"node AS {column}", "parent AS above")
    updates = {column: coalesce("above", column), "moved": col("above").isNotNull()}
    return (
        df.join(lookup, column, "left")
        .withColumns(updates)
        .select("node", "parent", "moved")
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node of a forest at its root, halving the depth with each self-join."""
    while True:
        parents = stored(_replace_with_parents(parents, parents, "parent"))
        if parents.filter("moved").isEmpty():
            return parents.drop("moved")
