"""Per-document sampling rates that match a corpus to target proportions of overlapping domains.

Domain membership is a soft assignment given by each document's posterior, so a single rate per
domain cannot reach the targets. Instead, a rate is fitted per document by non-negative least
squares on the residuals between each domain's expected and target token counts.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    element_at,
    expr,
    floor,
    greatest,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ebbline.llm.domains import DomainClassifier
from ebbline.llm.tables import pack_row
from ebbline.llm.texts import WORD_PATTERN, text_or_empty
from ebbline.operators.joins import join_lookup
from ebbline.operators.sampling import SEED
from ebbline.runtime import create_local_dataframe, stored

logger = logging.getLogger(__name__)

_REPORT_COLUMN_TYPES = {
    "domain": "string",
    "natural_tokens": "double",
    "target_tokens": "double",
    "expected_tokens": "double",
}


@dataclass(frozen=True)
class Mixture:
    """A fitted data mixture.

    Attributes:
        rates: One row per document with ``doc_id``, ``text_hash``, ``n_tokens``, the most likely
            ``domain``, the ``posterior``, the sampling ``rate`` and the integer number of
            ``copies`` sampled at that rate.
        report: Natural, target and expected token counts per domain, in posterior order.
    """

    rates: DataFrame
    report: DataFrame

    def sample(self, documents: DataFrame) -> DataFrame:
        """Return each fitted document ``copies`` times, preserving all columns."""
        key = struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
            "key"
        )
        copy_counts = self.rates.selectExpr(
            "struct(doc_id, text_hash) AS key", "copies"
        )
        overrides = stored(copy_counts.filter("copies != 1").distinct())
        joined = join_lookup(
            documents.select(key, pack_row()), overrides, ["key"], "left"
        )
        replicated = joined.selectExpr(
            "row", "explode(array_repeat(0, coalesce(copies, 1)))"
        )
        return replicated.select("row.*")


def fit_mixture(
    documents: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    tolerance: float = 1e-3,
    max_steps: int = 100,
    classifier: DomainClassifier = DomainClassifier(),
    seed: int = SEED,
) -> Mixture:
    """Fit a sampling rate for each (``doc_id``, ``text``) row, counting words as tokens.

    Each projected gradient descent step runs one aggregation over all documents and collects only
    the per-domain totals. If the targets are infeasible, the closest solution found is returned
    and the report shows the gap.

    Null and empty texts have no tokens but still get a rate from their posterior. Long texts are
    not truncated. Duplicate rows are each counted and share one random draw; a null id is treated
    as a regular id. Empty input produces no rates, and extra columns are ignored.

    Args:
        labels: ``doc_id`` and ``domain`` for documents with a known domain or source.
        weights: Relative token share of each domain. Unlisted domains default to 1.
        total_tokens: Target size of the mixture. Defaults to the corpus size.
        tolerance: Allowed deviation from each domain's target, as a fraction of the mixture size.
    """
    model = classifier.fit(documents, labels)
    domain_weights = np.array(
        [weights.get(domain, 1.0) for domain in model.domains], float
    )
    if domain_weights.min() < 0 or not domain_weights.sum() > 0:
        raise ValueError("weights must not be negative, and one must be positive")
    doc_stats = documents.select(
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN))
        .cast("bigint")
        .alias("n_tokens"),
        "text",
    )
    posteriors = stored(model.posteriors(doc_stats, "doc_id", "text_hash", "n_tokens"))

    natural = _compute_expected_tokens(posteriors, lit(1.0), len(domain_weights))
    mixture_size = natural.sum() if total_tokens is None else total_tokens
    targets = mixture_size * domain_weights / domain_weights.sum()
    rate, expected = _descend(
        posteriors, natural, targets, tolerance * mixture_size, max_steps
    )

    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text_hash"), 11) / 2.0**53
    )
    top_domain_index = expr("int(array_position(posterior, array_max(posterior)))")
    rates = posteriors.withColumns(
        {"domain": element_at(lit(list(model.domains)), top_domain_index), "rate": rate}
    ).withColumn("copies", floor(col("rate") + uniform).cast("int"))
    totals = zip(
        model.domains,
        natural.tolist(),
        targets.tolist(),
        expected.tolist(),
        strict=True,
    )
    return Mixture(
        rates,
        create_local_dataframe(documents.sparkSession, totals, _REPORT_COLUMN_TYPES),
    )


def _descend(
    posteriors: DataFrame,
    natural: np.ndarray,
    targets: np.ndarray,
    atol: float,
    max_steps: int,
) -> tuple[Column, np.ndarray]:
    """Run projected gradient descent and return the rate column and expected token counts.

    Residuals are weighted by natural domain size and steps by document token count. This bounds
    the curvature by 1, so a unit step size decreases the loss and no line search is needed.
    """
    initial_rate = float(targets.sum() / natural.sum()) if natural.any() else 1.0
    steps = []
    rate = lit(initial_rate)
    expected = initial_rate * natural
    while np.abs(expected - targets).max() > atol:
        steps.append(((targets - expected) / np.maximum(natural, 1)).tolist())
        rate = _replay_gradient_steps(initial_rate, steps)
        previous = expected
        expected = _compute_expected_tokens(posteriors, rate, len(targets))
        if len(steps) >= max_steps or np.abs(expected - previous).max() <= atol / 100:
            logger.warning(
                "the mixture stops at %s tokens for targets of %s", expected, targets
            )
            break
    return rate, expected


def _replay_gradient_steps(
    initial_rate: float, steps: Sequence[Sequence[float]]
) -> Column:
    """Derive the rate from the posterior and step history to avoid rewriting a rates table."""

    def apply_step(rate: Column, step: Column) -> Column:
        delta = sum(col("posterior")[i] * step[i] for i in range(len(steps[0])))
        return greatest(rate + delta, lit(0.0))

    return aggregate(lit(steps), lit(initial_rate), apply_step)


def _compute_expected_tokens(
    posteriors: DataFrame, rate: Column, num_domains: int
) -> np.ndarray:
    weighted = posteriors.select("posterior", (rate * col("n_tokens")).alias("tokens"))
    sum_exprs = [
        f"coalesce(sum(tokens * posterior[{i}]), 0)" for i in range(num_domains)
    ]
    return np.array(weighted.selectExpr(*sum_exprs).first())
