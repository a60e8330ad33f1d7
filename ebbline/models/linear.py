"""Class-balanced logistic regression."""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, concat, expr

from ebbline.functions.formulas import number, sigmoid
from ebbline.models.base import ClassSizes, score_by_formula
from ebbline.models.newton import TaylorExpansion, minimize_together
from ebbline.operators.matrices import sum_over_rows
from ebbline.runtime import cached


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression whose coefficients apply to ``(x - centre) * scale``."""

    intercept: float
    coefficients: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def score(self, df: DataFrame, into: str = "score") -> DataFrame:
        raw_coefs = self.coefficients * self.scale
        terms = [f"{number(coef)} * x[{i}]" for i, coef in enumerate(raw_coefs) if coef]
        log_odds = " + ".join(
            [number(self.intercept - raw_coefs @ self.centre), *terms]
        )
        return score_by_formula(df, sigmoid(log_odds), into)


@dataclass(frozen=True)
class Logistic:
    """L2-regularised logistic regression with an unpenalised intercept.

    Minimises the class-balanced sum of log losses plus ``penalty / 2`` times the squared L2 norm
    of the coefficients.

    The features are few and nearly collinear. MLlib's L-BFGS needs well over a hundred passes on
    such data, so this uses Newton's method, aggregating the Hessian along with the gradient, and
    converges in about six.
    """

    penalty: float = 1.0
    standardize: bool = True

    def fit(self, examples: DataFrame) -> LogisticModel:
        return self.fit_together([self], examples, ["true"])[0][0]

    @staticmethod
    def fit_together(
        learners: Sequence["Logistic"], examples: DataFrame, subsets: Sequence[str]
    ) -> list[list[LogisticModel]]:
        """Fit every learner on every subset, sharing the cached data and each pass over it."""
        class_sizes = ClassSizes.of_subsets(examples, subsets)
        subset_flags = [expr(f"IF({subset}, 1D, 0D)") for subset in subsets]
        metrics = Summarizer.metrics("count", "mean", "variance", "min", "max")
        summary_df = examples.select(
            [metrics.summary(col("features"), flag) for flag in subset_flags]
        )
        fit_params = [
            _FitParams(
                i,
                class_sizes[i].balanced_weights(),
                learner.penalty,
                *learner._scaling(summary),
            )
            for learner, (i, summary) in itertools.product(
                learners, enumerate(summary_df.first())
            )
        ]
        num_coefs = len(fit_params[0].centre) + 1
        packed_col = concat(
            array(expr("double(churn)"), *subset_flags), vector_to_array("features")
        )

        def evaluate_losses(points: Mapping[int, np.ndarray]) -> list[TaylorExpansion]:
            def compute_batch_terms(batch: np.ndarray) -> np.ndarray:
                return np.array(
                    [fit_params[i].terms(batch, coefs) for i, coefs in points.items()]
                )

            return [
                TaylorExpansion(
                    sums[0],
                    sums[1 : num_coefs + 1],
                    sums[num_coefs + 1 :].reshape(num_coefs, num_coefs),
                )
                for sums in sum_over_rows(
                    packed_df,
                    compute_batch_terms,
                    [len(points), 1 + num_coefs + num_coefs * num_coefs],
                )
            ]

        penalties = [
            np.array([0.0] + [params.penalty] * len(params.centre))
            for params in fit_params
        ]
        with cached(examples.select(packed_col)) as packed_df:
            optima = minimize_together(evaluate_losses, penalties)
        models = [
            LogisticModel(optimum[0], optimum[1:], params.centre, params.scale)
            for params, optimum in zip(fit_params, optima, strict=True)
        ]
        return [
            list(learner_models)
            for learner_models in itertools.batched(models, len(subsets))
        ]

    def _scaling(self, summary: Row) -> tuple[np.ndarray, np.ndarray]:
        """Return means and scale factors. Constant features are scaled to 0 and get no weight."""
        count, *vectors = summary
        mean, variance, mins, maxs = (vector.toArray() for vector in vectors)
        std = (
            np.sqrt(variance * (count - 1) / count)
            if self.standardize
            else np.ones_like(mean)
        )
        return mean, np.divide(1, std, out=np.zeros_like(mean), where=mins < maxs)


class _FitParams(NamedTuple):
    """Parameters a task needs to fit one learner on one subset."""

    subset: int
    weights: tuple[float, float]
    penalty: float
    centre: np.ndarray
    scale: np.ndarray

    def terms(self, batch: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Return the loss, gradient and Hessian for this subset's rows as one flat array.

        Each row of ``batch`` holds the label, one flag per subset, then the features.
        """
        subset_rows = batch[batch[:, 1 + self.subset] == 1]
        labels = subset_rows[:, 0]
        features = subset_rows[:, -len(self.centre) :]
        weights = np.where(labels == 1, self.weights[1], self.weights[0])
        inputs = np.column_stack(
            [np.ones(len(subset_rows)), (features - self.centre) * self.scale]
        )
        log_odds = inputs @ coefficients
        log_normaliser = np.logaddexp(0, log_odds)
        probs = np.exp(log_odds - log_normaliser)
        loss = weights @ (log_normaliser - labels * log_odds)
        gradient = (weights * (probs - labels)) @ inputs
        hessian = (inputs.T * (weights * probs * (1 - probs))) @ inputs
        return np.concatenate([[loss], gradient, hessian.ravel()])
