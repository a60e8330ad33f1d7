"""Proportional hazards model (Cox 1972) of time to churn, with Breslow ties and baseline hazard.

A classifier treats a user who has not churned as one who never will. Here such a user is
right-censored at the end of the log.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ebbline.functions.formulas import (
    Formulas,
    derive_columns,
    to_aliased_columns,
    number,
    quote_identifier,
    summarize,
)
from ebbline.models.newton import TaylorExpansion, minimize
from ebbline.operators.ordering import running_totals
from ebbline.runtime import materialize

# Number of blocks per day used to partition durations for sorting.
_BLOCKS_PER_DAY = 96


@dataclass(frozen=True)
class ProportionalHazards:
    """A Cox model on mean-centred covariates, with the training data for its baseline hazard."""

    covariates: Sequence[str]
    means: Sequence[float]
    coefficients: np.ndarray
    fitted_users: DataFrame

    @classmethod
    def fit(
        cls, users: DataFrame, covariates: Sequence[str], penalty: float = 0.005
    ) -> "ProportionalHazards":
        """Maximise the partial log-likelihood minus ``penalty`` times the squared coefficients."""
        train_df = materialize(users.select("duration", "churn", *covariates))
        means = train_df.selectExpr(
            *(f"coalesce(avg({quote_identifier(c)}), 0)" for c in covariates)
        ).first()
        centred = train_df.select(
            "duration",
            "churn",
            *to_aliased_columns(_centring_formulas(covariates, means)),
        )
        penalties = np.full(len(covariates), 2 * penalty)
        coefficients = minimize(
            lambda beta: _partial_likelihood(centred, beta), penalties
        )
        return cls(covariates, tuple(means), coefficients, centred)

    def baseline_hazard(self, horizon: float) -> float:
        """Return the cumulative hazard at the mean covariates, up to and including ``horizon``."""
        risk_sets = _risk_sets(self.fitted_users, self.coefficients, {"s": "1"}, {})
        hazard = risk_sets.filter(f"duration <= {number(horizon)}").selectExpr(
            "sum(churned / s)"
        )
        return hazard.first()[0] or 0.0

    def predict(self, users: DataFrame, horizon: int) -> DataFrame:
        """Predict each user's ``relative_hazard`` and ``survival_<horizon>`` probability."""
        survival = f"exp(-{number(self.baseline_hazard(horizon))} * relative_hazard)"
        return derive_columns(
            self._relative_hazards(users), {f"survival_{horizon}": survival}
        )

    def predict_each(self, users: DataFrame) -> DataFrame:
        """Predict each user's ``survival`` probability at that user's ``horizon_days``.

        Users are unioned and sorted with the baseline hazard increments, so a running total gives
        each user's cumulative hazard. Neither side is collected or broadcast.
        """
        risk_sets = _risk_sets(self.fitted_users, self.coefficients, {"s": "1"}, {})
        increments = risk_sets.selectExpr(
            "duration AS horizon_days", "churned / s AS step"
        )
        user_hazards = self._relative_hazards(users, "horizon_days")
        merged = materialize(
            user_hazards.unionByName(increments, allowMissingColumns=True)
        )
        totals = running_totals(
            merged, ["horizon_days", "user_id"], {"hazard": "nvl(step, 0)"}
        )
        return totals.filter("user_id IS NOT NULL").selectExpr(
            "user_id", "horizon_days", "exp(-hazard * relative_hazard) AS survival"
        )

    def _relative_hazards(self, users: DataFrame, *extra_cols: str) -> DataFrame:
        centred = users.select(
            "user_id",
            *extra_cols,
            *to_aliased_columns(_centring_formulas(self.covariates, self.means)),
        )
        hazard = f"exp({_linear_predictor_sql(self.coefficients)}) AS relative_hazard"
        return centred.selectExpr("user_id", *extra_cols, hazard)


def _centring_formulas(covariates: Sequence[str], means: Sequence[float]) -> Formulas:
    pairs = enumerate(zip(covariates, means, strict=True))
    return {
        f"x{i}": f"{quote_identifier(name)} - {number(mean)}"
        for i, (name, mean) in pairs
    }


def _linear_predictor_sql(coefficients: np.ndarray) -> str:
    return " + ".join(f"{number(value)} * x{i}" for i, value in enumerate(coefficients))


def _risk_sets(
    users: DataFrame,
    coefficients: np.ndarray,
    risk_terms: Formulas,
    event_terms: Formulas,
) -> DataFrame:
    """Return risk set aggregates, with one row per distinct churn time.

    ``risk_terms`` are weighted by hazard and summed over all users still at risk, using a running
    total in descending order of duration. ``event_terms`` are summed over the users who churned at
    that time. Ties are aggregated first, so a common duration does not become a hot key.
    """
    by_duration = summarize(
        derive_columns(
            users, {"hazard": f"exp({_linear_predictor_sql(coefficients)})"}
        ),
        ["duration"],
        {
            "churned": "sum(churn)",
            **{name: f"sum(churn * ({term}))" for name, term in event_terms.items()},
            **{
                f"{name}_now": f"sum(hazard * {term})"
                for name, term in risk_terms.items()
            },
        },
    )
    increments = {name: f"{name}_now" for name in risk_terms}
    block = f"floor(-duration * {_BLOCKS_PER_DAY})"
    return running_totals(by_duration, ["-duration"], increments, block=block).filter(
        "churned > 0"
    )


def _partial_likelihood(users: DataFrame, coefficients: np.ndarray) -> TaylorExpansion:
    """Compute the negative partial log-likelihood with its gradient and Hessian."""
    indices = range(len(coefficients))
    pairs = list(itertools.combinations_with_replacement(indices, 2))
    risk_terms = {
        "s": "1",
        **{f"s{i}": f"x{i}" for i in indices},
        **{f"s{i}_{j}": f"x{i} * x{j}" for i, j in pairs},
    }
    event_terms = {
        "predictor": _linear_predictor_sql(coefficients),
        **{f"own{i}": f"x{i}" for i in indices},
    }
    risk_sets = derive_columns(
        _risk_sets(users, coefficients, risk_terms, event_terms), {"s": "nullifzero(s)"}
    )
    agg_exprs = {
        "loss": "sum(coalesce(churned * ln(s) - predictor, double('infinity')))",
        **{f"g{i}": f"sum(churned * s{i} / s - own{i})" for i in indices},
        **{
            f"h{i}_{j}": f"sum(churned * (s{i}_{j} - s{i} / s * s{j}) / s)"
            for i, j in pairs
        },
    }
    sums = summarize(risk_sets, (), agg_exprs).first().asDict()
    sums = {name: 0.0 if value is None else value for name, value in sums.items()}
    hessian = [[sums[f"h{min(i, j)}_{max(i, j)}"] for j in indices] for i in indices]
    return TaylorExpansion(
        sums["loss"], np.array([sums[f"g{i}"] for i in indices]), np.array(hessian)
    )
