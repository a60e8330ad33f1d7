"""Test domain mixing on a corpus of two synthetic languages and mixed-language documents."""

from collections import Counter

import numpy as np
import pytest

from ebbline.llm.mixing import fit_mixture
from ebbline.runtime import create_local_dataframe
from tests.comparing import to_pandas
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text, split_words

SYLLABLES = {
    "north": "ba de ki lo",
    "south": "tsu rho wy ef",
    "both": "ba de ki lo tsu rho wy ef",
}
DOMAIN_BY_DOC_ID = dict(
    enumerate((["north"] * 7 + ["south", "both", "both"]) * 100, 100)
)
ROWS = [
    (n, generate_text(n, 40 + n % 77, SYLLABLES[domain]))
    for n, domain in DOMAIN_BY_DOC_ID.items()
]


@pytest.fixture(scope="module")
def labels(spark):
    """Label half of the documents, assigning each mixed-language one to a single language."""
    rows = [
        (n, ("north", "south")[n % 2] if domain == "both" else domain)
        for n, domain in DOMAIN_BY_DOC_ID.items()
    ][:500]
    column_types = {"doc_id": "bigint", "domain": "string"}
    return create_local_dataframe(
        spark, [*rows, (None, "west"), (4, None)], column_types
    )


@pytest.fixture(scope="module")
def mixture(spark, labels):
    return fit_mixture(
        documents(spark, [*ROWS, *EDGE_CASE_DOCUMENTS[:-3]]),
        labels,
        {"south": 2, "absent": 9},
    )


def token_totals(rates, weight_col: str = "rate") -> np.ndarray:
    return (rates[weight_col] * rates.n_tokens).to_numpy() @ np.stack(rates.posterior)


def test_posteriors_of_unlabelled_documents_reflect_domain_mix(mixture):
    rates = to_pandas(mixture.rates.where("doc_id >= 600"))
    p_south = rates.posterior.str[1].groupby(rates.doc_id.map(DOMAIN_BY_DOC_ID)).mean()
    assert (
        p_south["north"] < 0.05
        and p_south["south"] > 0.9
        and 0.25 < p_south["both"] < 0.75
    )


def test_expected_and_sampled_token_counts_match_targets_within_tolerance(mixture):
    rates = to_pandas(mixture.rates)
    report = to_pandas(mixture.report, "domain")
    total_tokens = sum(
        len(split_words(text)) for _, text in [*ROWS, *EDGE_CASE_DOCUMENTS[:-3]]
    )
    targets = [total_tokens / 3, 2 * total_tokens / 3]
    assert rates.rate.min() >= 0 and list(report.target_tokens) == pytest.approx(
        targets
    )
    assert token_totals(rates) == pytest.approx(targets, abs=total_tokens / 1000)
    assert token_totals(rates) == pytest.approx(list(report.expected_tokens))
    assert token_totals(rates, "copies") == pytest.approx(targets, rel=0.1)


def test_sample_replicates_rows_by_copy_count(spark, mixture):
    docs_df = documents(spark, [*ROWS, *EDGE_CASE_DOCUMENTS[:-3]])
    expected_copies = Counter()
    for row in mixture.rates.collect():
        expected_copies[row.doc_id] += row.copies
    sample_df = mixture.sample(docs_df)
    assert (
        sample_df.dtypes == docs_df.dtypes
        and Counter(r.doc_id for r in sample_df.collect()) == expected_copies
    )


def test_rates_are_clipped_at_zero_for_infeasible_target(spark, labels):
    docs_df = documents(spark, [*ROWS, *EDGE_CASE_DOCUMENTS])
    rates = to_pandas(
        fit_mixture(docs_df, labels, {"north": 0}, 9000, max_steps=12).rates
    )
    north, south = token_totals(rates)
    assert (
        rates.rate.min() == 0
        and north < 0.2 * south
        and south == pytest.approx(9000, rel=0.1)
    )


def test_mixing_is_noop_without_labels_or_rows(spark, labels):
    for rows in (EDGE_CASE_DOCUMENTS, []):
        fitted = fit_mixture(documents(spark, rows), labels.limit(0), {})
        assert [(row.domain, row.copies) for row in fitted.rates.collect()] == (
            [("unknown", 1)] * len(rows)
        )
