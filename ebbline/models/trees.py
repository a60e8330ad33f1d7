"""Random forests.

MLlib is used for small tables and very deep trees. On large tables its per-row, per-tree caching
dominates the runtime, so ``forest_passes`` fits the same kind of forest instead, with different
random draws.
"""

import threading
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from ebbline.functions.events import seeded_uniform
from ebbline.functions.formulas import derive_columns
from ebbline.models.base import Classifier, ClassSizes, fit_estimator, weighted
from ebbline.models.forest_passes import ForestTaskParams, fit_forests_distributed
from ebbline.models.growing import predict_leaf_values
from ebbline.operators.matrices import map_rows
from ebbline.operators.sampling import SEED
from ebbline.runtime import run_concurrently

# The maximum tree depth that MLlib supports.
UNLIMITED_DEPTH = 30

# MLlib stores every node as several objects in one process, so cap the nodes per sub-forest.
_NODES_AT_ONCE = 1 << 23

# MLlib caches a sample count and several node IDs per (row, tree) pair. Forests with more pairs
# than this are fitted two at a time, as more concurrent fits would spill their caches to disk.
_LARGE_FIT = 1 << 26
_LARGE_FITS = threading.BoundedSemaphore(2)

# Use forest_passes above this row count, up to the depth where a tree's histograms take a few MB.
_MLLIB_ROWS = 1 << 16
_DEEPEST_BY_PASSES = 12


@dataclass(frozen=True)
class VotingTrees:
    """A tree ensemble that scores a row by averaging its leaf churn probabilities."""

    trees: Sequence[np.ndarray]
    width: int

    def importances(self) -> np.ndarray:
        """Return each feature's share of the impurity reduction, weighting all trees equally."""
        gains = [
            np.bincount(tree["feature"], tree["gain"], self.width)
            for tree in self.trees
        ]
        totals = sum(tree_gains / (tree_gains.sum() or 1) for tree_gains in gains)
        return totals / (totals.sum() or 1)

    def score(self, df: DataFrame, into: str = "score") -> DataFrame:
        trees = self.trees

        def predict_proba(rows: np.ndarray) -> np.ndarray:
            return sum(predict_leaf_values(tree, [0], rows) for tree in trees) / len(
                trees
            )

        return df.withColumn(
            into, map_rows(vector_to_array("features"), predict_proba)[0]
        )


@dataclass(frozen=True)
class Forest:
    """A random forest.

    Without ``bootstrap`` every tree is trained on all users, and the trees differ only in the
    features sampled as split candidates. The size of deep trees increases with the number of users;
    ``leaf_share``, the minimum weight fraction per leaf, can bound it.
    """

    trees: int = 100
    depth: int = 10
    leaf_size: int = 1
    balanced: bool = True
    bootstrap: bool = True
    bins: int = 32
    leaf_share: float = 0.0
    seed: int = SEED

    def fit(self, examples: DataFrame) -> Classifier | VotingTrees:
        sizes = ClassSizes.of(examples)
        if self._suits_passes(sizes):
            return self._fit_by_passes(examples, {"true": sizes})["true"]
        return self.fit_mllib(examples, sizes)

    @staticmethod
    def fit_together(
        forests: Sequence["Forest"], examples: DataFrame, subsets: Sequence[str]
    ) -> list[list[Classifier | VotingTrees]]:
        """Fit every forest on every subset. A forest's large subsets share scans and passes."""
        spark = examples.sparkSession
        sizes = dict(
            zip(subsets, ClassSizes.of_subsets(examples, subsets), strict=True)
        )

        def fit_subsets(forest: Forest) -> list[Classifier | VotingTrees]:
            large = {
                subset: size
                for subset, size in sizes.items()
                if forest._suits_passes(size)
            }
            models = forest._fit_by_passes(examples, large) if large else {}

            def get_or_fit_model(subset: str) -> Classifier | VotingTrees:
                return models.get(subset) or forest.fit_mllib(
                    examples.filter(subset), sizes[subset]
                )

            return run_concurrently(spark, get_or_fit_model, subsets)

        return run_concurrently(spark, fit_subsets, forests)

    def fit_mllib(
        self, examples: DataFrame, sizes: ClassSizes | None = None
    ) -> Classifier:
        """Fit with MLlib regardless of data size, giving a model that MLlib can save and load."""
        sizes = sizes or ClassSizes.of(examples)
        with _LARGE_FITS if sum(sizes) * self.trees > _LARGE_FIT else nullcontext():
            return self.grow(
                examples, sizes.balanced_weight() if self.balanced else "1"
            )

    def groves(self, rows: int) -> list["Forest"]:
        """Split into sub-forests that fit in memory at the worst-case tree size for ``rows``."""
        max_nodes = 2 * min(rows // self.leaf_size + 1, 2**self.depth)
        batch_size = max(_NODES_AT_ONCE // max_nodes, 1)
        if self.trees <= batch_size:
            return [self]
        num_batches = -(-self.trees // batch_size)
        # MLlib adds the partition index to the seed, so consecutive seeds would share random draws.
        return [
            replace(
                self,
                trees=len(range(i, self.trees, num_batches)),
                seed=self.seed + (i << 20),
            )
            for i in range(num_batches)
        ]

    def grow(self, examples: DataFrame, weight_expr: str = "1") -> Classifier:
        """Fit the MLlib forest on whichever classes are present in the examples."""
        forest = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.leaf_size,
            minWeightFractionPerNode=self.leaf_share,
            bootstrap=self.bootstrap,
            maxBins=self.bins,
            featureSubsetStrategy="sqrt",
            weightCol="weight",
            cacheNodeIds=True,
            seed=self.seed,
        )
        return Classifier(fit_estimator(forest, weighted(examples, weight_expr)))

    def _suits_passes(self, sizes: ClassSizes) -> bool:
        """Check whether to use ``forest_passes``. Invalid settings are left for MLlib to reject."""
        is_valid = (
            min(self.trees, self.leaf_size, self.bins - 1) > 0
            and 0 <= self.leaf_share < 0.5
        )
        return (
            is_valid
            and sum(sizes) > _MLLIB_ROWS
            and 0 < self.depth <= _DEEPEST_BY_PASSES
        )

    def _fit_by_passes(
        self, examples: DataFrame, subsets: dict[str, ClassSizes]
    ) -> dict[str, VotingTrees]:
        draw = seeded_uniform(SEED, "forest sample", "user_id", "x")
        rows = derive_columns(
            examples.withColumn("x", vector_to_array("features")), {"draw": draw}
        )
        num_features = rows.selectExpr("size(x)").first()[0]

        def build_params(sizes: ClassSizes) -> ForestTaskParams:
            settings = asdict(self) | {
                "width": num_features,
                "weights": sizes.balanced_weights() if self.balanced else (1.0, 1.0),
                "leaf_weight": self.leaf_share * sum(sizes),
            }
            return ForestTaskParams(
                *(settings[name] for name in ForestTaskParams._fields)
            )

        params = [*map(build_params, subsets.values())]
        max_rows = max(map(sum, subsets.values()))
        fitted = zip(
            subsets,
            fit_forests_distributed(rows, list(subsets), params, max_rows),
            strict=True,
        )
        return {subset: VotingTrees(trees, num_features) for subset, trees in fitted}
