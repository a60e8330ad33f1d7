"""Test the baseline against its formula and the context mixer against probability invariants."""

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ebbline.llm import context_mixing, parcels
from ebbline.llm.batches import Ragged
from ebbline.llm.language_model import LanguageModel
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text, split_words

TRAINING_DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS[:-3],
    *((seed, generate_text(seed, 200)) for seed in range(100, 160)),
]
# Random words over the full alphabet, giving far more contexts than a small table has slots.
DIVERSE_DOCUMENTS = [
    (seed, generate_text(seed, 300, " ".join(string.ascii_lowercase)))
    for seed in range(200, 240)
]


@pytest.fixture(scope="module")
def model(spark_at_scale):
    return LanguageModel.fit(
        documents(spark_at_scale, TRAINING_DOCUMENTS), slot_bits=14
    )


def bits(model, *texts) -> np.ndarray:
    return model.mixer.code_lengths(Ragged.of_bytes(pa.array(texts)))


@pytest.mark.parametrize("common_tokens", [1, 100, 10**9])
def test_baseline_matches_formula_for_any_broadcast_size(model, common_tokens):
    counts = Counter(
        token for _, text in TRAINING_DOCUMENTS for token in [*split_words(text), None]
    )
    expected = []
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        frequencies = [counts[token] for token in [*split_words(text), None]]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        expected.append(
            (
                doc_id,
                len(frequencies),
                sum(map(bool, frequencies)),
                counts.total(),
                round(score, 5),
            )
        )

    actual = model.score(
        documents(model.counts.sparkSession, EDGE_CASE_DOCUMENTS), common_tokens
    ).collect()
    assert Counter((*row[:4], round(row.base_score, 5)) for row in actual) == Counter(
        expected
    )
    assert all(-math.inf < row.score < 0 < row.bits_per_byte for row in actual)


@pytest.mark.parametrize("read", [0, 5, 128, 700])
def test_next_byte_probabilities_sum_to_one(model, read):
    prefix = generate_text(1, 200).encode()[:read]
    extended_bits = bits(model, *(prefix + bytes([byte]) for byte in range(256)))
    assert np.exp2(bits(model, prefix, b"x")[0] - extended_bits).sum() == pytest.approx(
        1
    )


def test_held_out_text_compresses_better_than_reversed_text(model):
    text = generate_text(999, 500)
    forward_bpb, reversed_bpb = bits(model, text, text[::-1]) / len(text)
    assert forward_bpb < 1.6 and reversed_bpb > 2 * forward_bpb


@pytest.mark.parametrize("rate", ["_MIXER_RATE", "_MAP_RATE"])
def test_mixer_and_map_online_updates_each_reduce_code_length(model, monkeypatch, rate):
    text = "badeki " * 500
    adaptive_bits = bits(model, text)
    monkeypatch.setattr(context_mixing, rate, 0)
    assert adaptive_bits < bits(model, text)


def test_scores_are_independent_of_batching_and_partitioning(spark, model):
    texts = [generate_text(seed, 40 * seed) for seed in range(1, 9)]
    assert list(bits(model, *texts)) == pytest.approx(
        [bits(model, text)[0] for text in texts]
    )
    refitted = context_mixing.ContextMixer.fit(
        documents(spark, TRAINING_DOCUMENTS[::-1]).coalesce(1), 14
    )
    assert np.array_equal(refitted.table, model.mixer.table)


def test_scores_are_independent_of_context_broadcast_size(spark_at_scale):
    train_df = documents(spark_at_scale, [*TRAINING_DOCUMENTS, *DIVERSE_DOCUMENTS[:30]])
    eval_df = documents(spark_at_scale, [*EDGE_CASE_DOCUMENTS, *DIVERSE_DOCUMENTS])
    join_model = LanguageModel.fit(train_df, slot_bits=10)
    broadcast_model = LanguageModel.fit(train_df)
    actual, expected = (
        Counter(
            (row.doc_id, round(row.score, 6)) for row in fitted.score(eval_df).collect()
        )
        for fitted in (join_model, broadcast_model)
    )
    assert actual == expected and actual.total() == len(EDGE_CASE_DOCUMENTS) + len(
        DIVERSE_DOCUMENTS
    )
    assert (
        join_model.mixer.table.nbytes <= 32 << 10 < broadcast_model.mixer.table.nbytes
    )
    with pytest.raises(ValueError, match="rare contexts"):
        bits(join_model, "text")


def test_sharded_scoring_matches_broadcast_and_reuses_shuffle(spark, monkeypatch):
    train_df = documents(spark, DIVERSE_DOCUMENTS[:30])
    eval_df = documents(spark, [*EDGE_CASE_DOCUMENTS[:-3], *DIVERSE_DOCUMENTS])

    def fit_and_measure(slot_bits: int):
        mixer = context_mixing.ContextMixer.fit(train_df, slot_bits)
        return mixer.measure(eval_df, lambda texts: [texts.lengths], "n_bytes bigint")

    broadcast_df = fit_and_measure(20)
    monkeypatch.setattr(context_mixing, "_TEXT_PER_BLOCK", 1 << 13)
    monkeypatch.setattr(context_mixing, "_TEXT_PER_SHARD", 1 << 8)
    sharded_df = fit_and_measure(10)
    actual, expected = (
        Counter((row.doc_id, round(row.bits, 6), row.n_bytes) for row in df.collect())
        for df in (sharded_df, broadcast_df)
    )
    assert actual == expected
    assert (
        "ReusedExchange" in sharded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_packed_hashes_and_counts_round_trip_at_under_half_size():
    rng = np.random.default_rng(0)
    limits = np.iinfo(np.int64)
    hashes = np.sort(
        [limits.min, limits.max, *rng.integers(limits.min, limits.max, 50_000)]
    )
    counts = rng.geometric(0.7, len(hashes))
    payload = parcels.pack(hashes, counts)
    assert np.array_equal(parcels.unpack(payload, 2), [hashes, counts])
    assert len(payload) < hashes.nbytes


def test_unseen_contexts_ignore_counts_of_colliding_contexts(spark):
    fitted = LanguageModel.fit(documents(spark, DIVERSE_DOCUMENTS), slot_bits=10)
    rows = [(1, "0" + string.digits * 5), (2, "0" + string.digits[::-1] * 5)]
    first, second = fitted.score(documents(spark, rows)).collect()
    assert first.score == pytest.approx(second.score)


def test_flushed_partial_counts_sum_to_same_totals(spark, monkeypatch):
    rows = [(seed, text * 100) for seed, text in DIVERSE_DOCUMENTS]
    expected = context_mixing.ContextMixer.fit(documents(spark, rows))
    monkeypatch.setattr(context_mixing, "_PAIRS_BEFORE_FLUSH", 16)
    actual = context_mixing.ContextMixer.fit(documents(spark, rows).coalesce(1))
    assert np.array_equal(actual.table, expected.table)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained = LanguageModel.fit(documents(spark, []), slot_bits=10)
    [row] = untrained.score(documents(spark, [(1, " Ab  c")])).collect()
    assert row == (1, 3, 0, 0, 0, pytest.approx(-len("ab c \n") * math.log10(256)), 8)
    assert untrained.score(documents(spark, [])).collect() == []
