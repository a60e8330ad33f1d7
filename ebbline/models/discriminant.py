"""Linear and quadratic discriminant analysis.

Sums of feature products are sufficient statistics for these models. A single pass aggregates
them per class and fold, and every variant and fold is then fitted from those sums.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ebbline.functions.formulas import derive_columns, to_aliased_columns
from ebbline.models.base import SingleClassError
from ebbline.operators.matrices import map_rows, to_double_array, sum_over_rows
from ebbline.transforms.columns import numeric_columns

_MIN_EIGENVALUE = 1e-8
# On standardised features, a smaller variance is rounding error: the feature is constant.
_MIN_VARIANCE = 1e-12


def compute_power_sums(
    examples: DataFrame, columns: Sequence[str], folds: int | None = None
) -> np.ndarray:
    """Compute the Gram matrix of ``[1, x, x * x]`` per class, or per (fold, class) with ``folds``.

    The columns should be non-null and standardised to avoid precision loss when centring the sums.
    """
    size = 1 + 2 * len(columns)
    shape = (folds or 1, 2, size, size)

    def compute_grams(batch: np.ndarray) -> np.ndarray:
        group_keys = batch[:, :2].astype(int)
        values = batch[:, 2:]
        powers = np.column_stack([np.ones(len(batch)), values, values * values])
        sums = np.zeros(shape)
        for key in np.ndindex(shape[:2]):
            group_rows = powers[(group_keys == key).all(axis=1)]
            sums[key] = group_rows.T @ group_rows
        return sums

    df = examples if folds else derive_columns(examples, {"fold": "0"})
    sums = sum_over_rows(
        df.select(to_double_array(["fold", "churn", *columns])), compute_grams, shape
    )
    return sums if folds else sums[0]


class _Spread(NamedTuple):
    """A group's size, mean, and moments E[d_i * d_j] and E[(d_i * d_j) ** 2] for d = x - mean."""

    size: float
    mean: np.ndarray
    covariance: np.ndarray
    fourth_moments: np.ndarray

    @classmethod
    def of(cls, gram: np.ndarray) -> "_Spread":
        size, num_features = gram[0, 0], len(gram) // 2
        mean = gram[0, 1 : num_features + 1] / size
        identity = np.eye(num_features)
        deviation = np.column_stack([-mean, identity, 0 * identity])
        squared = np.column_stack([mean * mean, -2 * mean * identity, identity])
        return cls(
            size,
            mean,
            deviation @ gram @ deviation.T / size,
            squared @ gram @ squared.T / size,
        )

    def rescaled(self, scaling: np.ndarray) -> "_Spread":
        """Return the moments after applying a matrix that selects and scales features."""
        fourth_moments = scaling**2 @ self.fourth_moments @ scaling.T**2
        covariance = scaling @ self.covariance @ scaling.T
        return _Spread(self.size, scaling @ self.mean, covariance, fourth_moments)


def _standardise_classes(sums: np.ndarray) -> tuple[np.ndarray, list[_Spread]]:
    """Return a standardising matrix that drops constant features, and the scaled class moments."""
    if not sums[:, 0, 0].all():
        raise SingleClassError("training needs both classes")
    variances = _Spread.of(sums.sum(axis=0)).covariance.diagonal()
    has_variance = variances > _MIN_VARIANCE
    scaling = (
        np.eye(len(variances))[has_variance] / np.sqrt(variances[has_variance])[:, None]
    )
    return scaling, [_Spread.of(gram).rescaled(scaling) for gram in sums]


def _pseudo_inverse(covariance: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the pseudo-inverse and log pseudo-determinant, ignoring near-zero eigenvalues."""
    eigvals, eigvecs = np.linalg.eigh(covariance)
    mask = eigvals >= _MIN_EIGENVALUE
    return (eigvecs[:, mask] / eigvals[mask]) @ eigvecs[:, mask].T, np.log(
        eigvals[mask]
    ).sum()


@dataclass(frozen=True)
class DecisionBoundary:
    """Churn log-odds of the form ``z'Az + b'z + c``, where ``z`` is the scaled feature vector."""

    scaling: np.ndarray
    quadratic: np.ndarray | None
    linear: np.ndarray
    constant: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row."""
        scaled = features @ self.scaling.T
        coeffs = (
            self.linear
            if self.quadratic is None
            else self.linear + scaled @ self.quadratic
        )
        return (scaled * coeffs).sum(axis=1) + self.constant


@dataclass(frozen=True)
class LinearDiscriminant:
    """LDA: Gaussian classes with a pooled covariance and optional Ledoit-Wolf shrinkage."""

    shrink: bool = False

    def fit(self, sums: np.ndarray) -> DecisionBoundary:
        """Fit from the per-class output of ``compute_power_sums``."""
        scaling, classes = _standardise_classes(sums)
        neg, pos = classes
        n_users = neg.size + pos.size
        if self.shrink:
            pooled = (
                sum(stats.size * _ledoit_wolf_covariance(stats) for stats in classes)
                / n_users
            )
        else:
            pooled = sum(stats.size * stats.covariance for stats in classes) / max(
                n_users - 2, 1
            )
        coeffs = _pseudo_inverse(pooled)[0] @ (pos.mean - neg.mean)
        intercept = math.log(pos.size / neg.size) - coeffs @ (neg.mean + pos.mean) / 2
        return DecisionBoundary(scaling, None, coeffs, intercept)


def _ledoit_wolf_covariance(stats: _Spread) -> np.ndarray:
    """Estimate the covariance by applying Ledoit-Wolf (2004) shrinkage to the correlations."""
    variances = stats.covariance.diagonal()
    has_variance = variances > _MIN_VARIANCE
    if not has_variance.any():
        return np.zeros_like(stats.covariance)
    stddevs = np.sqrt(np.where(has_variance, variances, 1))
    standardised = stats.rescaled(np.diag(has_variance / stddevs))
    target = standardised.covariance.diagonal().mean() * np.eye(len(variances))
    sampling_variance = (
        standardised.fourth_moments - standardised.covariance**2
    ).sum() / stats.size
    squared_distance = ((standardised.covariance - target) ** 2).sum()
    shrinkage = (
        np.clip(sampling_variance / squared_distance, 0, 1) if squared_distance else 0
    )
    shrunk_correlation = (1 - shrinkage) * standardised.covariance + shrinkage * target
    return shrunk_correlation * np.outer(stddevs, stddevs)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """QDA: Gaussian classes, each covariance S regularised to ``(1 - strength) S + strength I``."""

    strength: float = 0.0

    def fit(self, sums: np.ndarray) -> DecisionBoundary:
        """Fit from the per-class output of ``compute_power_sums``."""
        scaling, classes = _standardise_classes(sums)
        neg_terms, pos_terms = map(self._log_density, classes)
        return DecisionBoundary(
            scaling, *(pos - neg for neg, pos in zip(neg_terms, pos_terms, strict=True))
        )

    def _log_density(self, stats: _Spread) -> tuple[np.ndarray, np.ndarray, float]:
        sample_cov = stats.covariance * stats.size / max(stats.size - 1, 1)
        covariance = (1 - self.strength) * sample_cov + self.strength * np.eye(
            len(sample_cov)
        )
        precision, log_determinant = _pseudo_inverse(covariance)
        linear_coeffs = precision @ stats.mean
        intercept = (
            math.log(stats.size) - (log_determinant + linear_coeffs @ stats.mean) / 2
        )
        return -precision / 2, linear_coeffs, intercept


Discriminant = LinearDiscriminant | QuadraticDiscriminant


def with_log_odds(
    df: DataFrame, columns: Sequence[str], boundaries: Mapping[str, DecisionBoundary]
) -> DataFrame:
    """Replace the feature columns with one log-odds column per boundary, in a single pass."""

    def evaluate(features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [boundary.log_odds(features) for boundary in boundaries.values()]
        )

    other_cols = [name for name in df.columns if name not in columns]
    scored_df = df.select(
        *other_cols, map_rows(to_double_array(columns), evaluate).alias("_log_odds")
    )
    log_odds_exprs = {name: f"_log_odds[{i}]" for i, name in enumerate(boundaries)}
    return scored_df.select(*other_cols, *to_aliased_columns(log_odds_exprs))


def discriminant_log_odds(
    train_df: DataFrame, test_df: DataFrame, models: Mapping[str, Discriminant]
) -> DataFrame:
    """Fit the models on standardised training data; return a test log-odds column per model."""
    columns = numeric_columns(train_df)
    sums = compute_power_sums(train_df, columns)
    return with_log_odds(
        test_df, columns, {name: model.fit(sums) for name, model in models.items()}
    )
