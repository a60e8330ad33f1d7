"""Test the factorization machine on synthetic texts with placeholder words for toxic terms."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ebbline.llm.toxicity import FactorizationMachine, hash_terms
from ebbline.llm.training import ParameterMixing, sample_labelled_documents
from ebbline.runtime import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def labels(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, {"doc_id": "bigint", "toxic": "int"})
    )


def scores(model, spark, texts) -> list[float]:
    return [
        score
        for _, score in sorted(
            model.score(documents(spark, enumerate(texts))).collect()
        )
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    """Build documents and labels where every fifth text has a variant of the same toxic stem."""
    toxic_words = [
        f" grak{generate_text(n, 1)}" if n % 5 == 0 else "" for n in range(100, 400)
    ]
    doc_rows = [(n, generate_text(n) + word) for n, word in enumerate(toxic_words, 100)]
    label_rows = [(n, int(bool(word))) for n, word in enumerate(toxic_words, 100)]
    return documents(spark, [*doc_rows, *EDGE_CASE_DOCUMENTS]), labels(
        spark, [*label_rows, (None, 1), (4, None), (1, 0)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return FactorizationMachine().fit(*corpus)


def test_detects_unseen_toxic_variants_at_any_position(spark, model):
    long_text = generate_text(7, 30_000)
    quoted_text = (
        "\N{LEFT DOUBLE QUOTATION MARK}GRAKISH\N{RIGHT DOUBLE QUOTATION MARK}, "
        + generate_text(8)
    )
    assert min(scores(model, spark, [f"{long_text} grakzz", quoted_text])) >= 0.7
    assert max(scores(model, spark, [long_text, generate_text(8), "", None])) < 0.2


def test_scores_every_edge_case_document(spark, model):
    actual = scores(model, spark, [text for _, text in EDGE_CASE_DOCUMENTS])
    assert len(actual) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score < 0.7 for score in actual
    )
    assert actual[0] == actual[1] and actual[9] == actual[10] == actual[11]
    assert model.score(documents(spark, EDGE_CASE_DOCUMENTS)).count() == len(
        EDGE_CASE_DOCUMENTS
    )
    assert scores(model, spark, []) == []


def test_toxic_near_duplicates_do_not_make_shared_benign_text_toxic(spark, corpus):
    benign_text = generate_text(0, 150, "tsu rho wy ef")
    near_duplicates = [(n, f"{benign_text} grakba {n}") for n in range(1000, 1200)]
    docs_df = documents(spark, near_duplicates)
    labels_df = labels(spark, [(n, 1) for n, _ in near_duplicates])
    fitted = FactorizationMachine().fit(
        corpus[0].union(docs_df), corpus[1].union(labels_df)
    )
    benign_score, toxic_score = scores(
        fitted, spark, [benign_text, near_duplicates[0][1]]
    )
    assert benign_score < 0.5 and toxic_score >= 0.7


def test_model_is_independent_of_partitioning(corpus, model):
    refitted = FactorizationMachine().fit(corpus[0].repartition(5), corpus[1])
    assert (refitted.parameters == model.parameters).all()


@pytest.mark.parametrize(("factors", "lowest", "highest"), [(8, 0.95, 1), (0, 0, 0.8)])
def test_learning_term_interactions_requires_latent_factors(
    spark, factors, lowest, highest
):
    """Each of two words is toxic with one group term and benign with the other."""
    rng = random.Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1500)]
    texts = [
        f"{('vermin', 'sly')[word]} {generate_text(n, 6)} {('zorbs', 'quells')[group]}"
        for n, (word, group) in enumerate(pairs)
    ]
    toxic = [int(word == group) for word, group in pairs]
    estimator = FactorizationMachine(
        factors=factors, optimizer=ParameterMixing(slice_rows=600)
    )
    fitted = estimator.fit(
        documents(spark, enumerate(texts)), labels(spark, enumerate(toxic[:1200]))
    )
    held_out = zip(scores(fitted, spark, texts[1200:]), toxic[1200:], strict=True)
    assert (
        lowest
        <= sum((score >= 0.5) == label for score, label in held_out) / 300
        <= highest
    )


def test_learns_rare_group_term_interactions_in_large_vocabulary(spark):
    """Each of twelve group terms is neutral alone and rarer than about 1,500 other terms."""
    rng = random.Random(0)
    words = [f"{n:03}zorbs" for n in range(264)]
    insults = words[:2]
    groups = words[2:14]
    filler = words[14:]
    pairs = [(n % 2, n // 2 % 12) for n in range(6300)]
    texts = [
        " ".join([insults[i], *rng.sample(filler, 32), groups[g]]) for i, g in pairs
    ]
    toxic = [int(insult == group % 2) for insult, group in pairs]
    labels_df = labels(spark, enumerate(toxic[:6000]))
    fitted = FactorizationMachine().fit(documents(spark, enumerate(texts)), labels_df)
    _, group_hashes = hash_terms(pa.array(groups), fitted.terms.classes)
    assert not np.isin(group_hashes, fitted.terms.hashes).any()
    held_out = zip(scores(fitted, spark, texts[6000:]), toxic[6000:], strict=True)
    assert sum((score >= 0.5) == label for score, label in held_out) / 300 >= 0.95


def test_empty_or_single_class_training_data_gives_neutral_scores(spark, corpus):
    for docs_df, labels_df in [
        (corpus[0].limit(0), corpus[1]),
        (corpus[0], corpus[1].filter("toxic = 1")),
    ]:
        [score] = set(
            scores(
                FactorizationMachine().fit(docs_df, labels_df), spark, ["grakba", None]
            )
        )
        assert math.isclose(score, 0.5)


def test_sample_respects_max_examples(corpus):
    labels_df = corpus[1].withColumn("label", col("toxic"))
    assert (
        sample_labelled_documents(corpus[0], labels_df, max_examples=25).count() == 25
    )
