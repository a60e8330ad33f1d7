"""Models for users' initial event sequences and daily activity time series."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ebbline.functions.formulas import derive_columns
from ebbline.models.base import Classifier, ClassSizes, fit_estimator, weighted
from ebbline.models.linear import Logistic
from ebbline.operators.matrices import map_rows
from ebbline.operators.sampling import SEED

# The shape features are numerous and highly correlated, so they need strong regularisation.
SHAPE_LEARNER = Logistic(penalty=300.0)

_NUM_HASH_BUCKETS = 1 << 14

# SQL expressions that extract string patterns at position `i` of a sequence.
_STEP_PATTERNS = (
    "concat('page ', tokens[i])",
    "concat('move ', coalesce(get(tokens, i - 1), -1), ' ', tokens[i])",
    "concat('wait ', ceil(log2(gap_hours[i] + 1)))",
    "IF(i = seq_length - 1, concat('last ', tokens[i]), NULL)",
)


def build_pattern_vectors(sequences_df: DataFrame) -> DataFrame:
    """Replace event sequences with ``features``: hashed pages, page transitions and time gaps.

    Each pattern sets one binary feature per count threshold reached (1, 2, 4, ...), so that long
    runs of song plays do not dominate rare pages. Padding is ignored.
    """
    positions = "sequence(0, seq_length - 1)"
    patterns = f"flatten(transform({positions}, i -> array_compact(array({', '.join(_STEP_PATTERNS)}))))"
    count_levels = "sequence(0, int(log2(seq_length)))"
    frequent_patterns = "filter(found, (pattern, i) -> pattern = get(found, i + shiftleft(1, level) - 1))"
    level_terms = f"transform(array_distinct({frequent_patterns}), pattern -> concat(pattern, ' x', level))"
    terms_df = derive_columns(
        derive_columns(sequences_df, {"found": f"sort_array({patterns})"}),
        {"terms": f"flatten(transform({count_levels}, level -> {level_terms}))"},
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASH_BUCKETS,
        binary=True,
    )
    drop_cols = ("seq_length", "tokens", "gap_hours", "mask", "found", "terms")
    return hashing_tf.transform(terms_df).drop(*drop_cols)


@dataclass(frozen=True)
class SparseLogistic:
    """Class-balanced logistic regression for high-dimensional sparse features."""

    penalty: float = 300.0
    passes: int = 50

    def fit(self, examples: DataFrame) -> Classifier:
        class_sizes = ClassSizes.of(examples)
        regression = LogisticRegression(
            weightCol="weight",
            regParam=self.penalty / (2 * class_sizes.stayers),
            standardization=False,
            maxIter=self.passes,
            tol=1e-5,
        )
        return Classifier(
            fit_estimator(regression, weighted(examples, class_sizes.churner_weight()))
        )


def build_shape_vectors(
    series_df: DataFrame, num_kernels: int = 32, seed: int = SEED
) -> DataFrame:
    """Add ``features`` for a linear model, extracted from equal-length daily ``series``.

    The features are the log counts and, for each random three-tap kernel, the maximum response and
    the proportion of positive values (ROCKET: Dempster, Petitjean and Webb 2020).
    """

    def extract_features(counts: np.ndarray) -> np.ndarray:
        log_counts = np.log1p(counts)
        num_days = counts.shape[1]
        rng = np.random.default_rng(seed)
        features = [log_counts]
        for _ in range(num_kernels):
            kernel = rng.normal(size=3)
            dilation = int(2 ** rng.uniform(0, math.log2(max(num_days / 2, 1))))
            padded = np.pad(log_counts, [(0, 0), (dilation, dilation)])
            response = rng.uniform(-1, 1)
            for i, weight in enumerate(kernel - kernel.mean()):
                response = response + weight * padded[:, i * dilation :][:, :num_days]
            features += [response.max(axis=1), (response > 0).mean(axis=1)]
        return np.column_stack(features)

    return series_df.withColumn(
        "features", array_to_vector(map_rows(col("series"), extract_features))
    )
