"""Toxicity classification with a factorization machine over hashed terms (Rendle 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes the
dot product of their vectors. An insult and a group name can thus be harmless apart, toxic together.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, log, make_valid_utf8, when

from ebbline.llm.batches import CHUNK_SIZE, Ragged, chunks, map_last_column
from ebbline.llm.characters import NUMBER, get_character_class_table, decode_code_points
from ebbline.llm.texts import text_or_empty
from ebbline.llm.training import (
    ParameterMixing,
    sample_labelled_documents,
    drop_near_duplicate_examples,
)
from ebbline.operators.sampling import SEED
from ebbline.runtime import stored

# Word prefixes also count as terms, so inflections of the same stem share parameters.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_TERM_BITS = 48
_HASH_BASE = 0x9E3779B97F4A7C15

# Use smaller chunks than usual because the latent vector is copied for every term in a chunk.
_BATCH_BYTES = CHUNK_SIZE // 8


def hash_terms(
    texts: pa.Array, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every lower-cased word and stem, including duplicates."""
    chars = decode_code_points(pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, " "))
    in_word = char_classes.take(chars.values) <= NUMBER
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    word_rows = np.repeat(
        np.arange(len(chars)), np.diff(np.searchsorted(starts, chars.bounds))
    )

    # Polynomial rolling hash: subtract two prefix sums, then shift back to the start of the word.
    num_chars = len(chars.values)
    prefix_sums = np.cumsum(
        np.full(num_chars, _HASH_BASE, np.uint64).cumprod() * chars.values
    )
    shift = np.full(num_chars, pow(_HASH_BASE, -1, 1 << 64), np.uint64).cumprod()[
        starts - 1
    ]
    offsets = prefix_sums[starts - 1]
    rows = [word_rows]
    hashes = [(prefix_sums[ends - 1] - offsets) * shift * np.uint64(_HASH_BASE)]
    for length in _STEM_LENGTHS:
        words = np.flatnonzero(ends - starts >= length)
        rows.append(word_rows[words])
        hashes.append(
            (prefix_sums[starts[words] + length - 1] - offsets[words]) * shift[words]
        )
    return np.concatenate(rows), (np.concatenate(hashes) >> 64 - _TERM_BITS).view(
        np.int64
    )


def _count_term_frequencies(
    rows: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct (row, term) pairs and their counts."""
    pairs, counts = np.unique(rows << _TERM_BITS | terms, return_counts=True)
    return pairs >> _TERM_BITS, pairs & (1 << _TERM_BITS) - 1, counts


@dataclass(frozen=True)
class TermVocabulary:
    """Hashed terms with dedicated parameters: toxicity ``cues``, then frequent context terms.

    Out-of-vocabulary terms are hashed into shared ``buckets``, indexed after the vocabulary.
    """

    hashes: np.ndarray
    cues: int
    buckets: int
    classes: np.ndarray

    def found_in(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return the term IDs and corresponding feature values for each text.

        Cues use sublinear term frequency and are not normalised by text length. A text's context
        terms and its buckets are each L2-normalised as a group.
        """
        return self.unpacked(*self.packed(texts))

    @property
    def _number_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.hashes) + self.buckets)

    def packed(self, texts: pa.Array) -> list[pa.Array]:
        """Encode each text as term IDs in the smallest dtype that fits, plus its cue counts."""
        rows, hashes = hash_terms(texts, self.classes)
        term_ids = pd.Index(self.hashes).get_indexer(hashes)
        term_ids = np.where(
            term_ids >= 0, term_ids, len(self.hashes) + hashes % self.buckets
        )
        rows, term_ids, counts = _count_term_frequencies(rows, term_ids)
        is_cue = term_ids < self.cues
        packed_ids = term_ids.astype(self._number_type)
        sizes, cue_sizes = (
            np.bincount(idx, minlength=len(texts)) for idx in (rows, rows[is_cue])
        )
        return [
            Ragged.of_lengths(
                packed_ids.view(np.uint8), sizes * packed_ids.itemsize
            ).to_binary(),
            Ragged.of_lengths(counts[is_cue], cue_sizes).to_lists(),
        ]

    def unpacked(
        self, packed_ids: pa.Array, cue_counts: pa.Array
    ) -> tuple[Ragged, Ragged]:
        """Decode the output of ``packed`` into term IDs and feature values, as in ``found_in``."""
        data = Ragged.of_bytes(packed_ids)
        dtype = self._number_type
        term_ids = Ragged(
            data.values.view(dtype).astype(np.intp), data.bounds // dtype.itemsize
        )
        is_context = term_ids.values >= self.cues
        groups = 2 * term_ids.owners() + (term_ids.values >= len(self.hashes))
        inputs = (np.maximum(np.bincount(groups, is_context), 1) ** -0.5)[groups]
        inputs[~is_context] = 1 + np.log(Ragged.of_lists(cue_counts).values)
        return term_ids, Ragged(inputs.astype(np.float32), term_ids.bounds)


def _forward(
    parameters: np.ndarray, term_ids: Ragged, inputs: Ragged
) -> tuple[np.ndarray, ...]:
    """Return per-text probabilities, input-scaled term parameters, and their per-text sums.

    Each row of ``parameters`` is a term's weight and latent vector; ``[-1, 0]`` holds the bias.
    """
    scaled = parameters.take(term_ids.values, axis=0) * inputs.values[:, None]
    sums = term_ids.sums(scaled)
    squares = term_ids.sums(np.einsum("tf,tf->t", scaled[:, 1:], scaled[:, 1:]))
    log_odds = (
        parameters[-1, 0] + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2
    )
    return np.exp(-np.logaddexp(0, -log_odds)), scaled, sums


def _compute_gradient(
    terms: TermVocabulary, decay: np.ndarray, parameters: np.ndarray, batch: pa.Table
) -> np.ndarray:
    term_ids, inputs = terms.unpacked(
        batch["terms"].combine_chunks(), batch["cue_counts"]
    )
    probability, scaled, sums = _forward(parameters, term_ids, inputs)
    errors = (probability - batch["label"].to_numpy()) / len(term_ids)
    rows = term_ids.owners()
    term_grads = sums.take(rows, axis=0) - scaled
    term_grads[:, 0] = 1
    term_grads *= (errors[rows] * inputs.values)[:, None]
    totals = [
        np.bincount(term_ids.values, column, len(parameters)) for column in term_grads.T
    ]
    gradient = np.column_stack(totals) + decay * parameters
    gradient[-1, 0] = errors.sum()
    return gradient


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine whose size is bounded by its hyperparameters."""

    terms: TermVocabulary
    parameters: np.ndarray

    def probability(self, text_col: str = "text") -> Column:
        """Return the probability that the full text in ``text_col`` is toxic, using only that column.

        Null and empty texts are scored by the bias alone. Identical texts get identical scores.
        """

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            batches = chunks([pa.record_batch({"text": texts})], _BATCH_BYTES)
            encoded = (self.terms.found_in(batch["text"]) for batch in batches)
            scores = [_forward(self.parameters, *features)[0] for features in encoded]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return toxicity(make_valid_utf8(text_or_empty(text_col)))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return one ``doc_id`` and ``score`` per input row, including duplicates and null IDs."""
        return documents.select("doc_id", self.probability().alias("score"))


@dataclass(frozen=True)
class FactorizationMachine:
    """Hyperparameters for the toxicity model.

    Attributes:
        max_examples: Maximum number of labelled documents to train on.
        max_cues: Maximum number of cues: terms at least twice as frequent in toxic texts.
        min_evidence: Minimum G statistic for a cue. The default corresponds to p = 0.001.
        context_terms: Number of most frequent non-cue terms that also get dedicated parameters.
        buckets: Number of hash buckets shared by all remaining terms.
        factors: Dimension of the latent vectors. With 0 the model is additive.
        weight_penalty: L2 penalty on the linear weights, relative to the summed log loss.
        factor_penalty: L2 penalty on the latent vectors and bucket weights, on the same scale.
    """

    max_examples: int = 50_000
    max_cues: int = 16_384
    min_evidence: float = 10.83
    context_terms: int = 1_024
    buckets: int = 32_768
    factors: int = 8
    weight_penalty: float = 0.02
    factor_penalty: float = 2.0
    optimizer: ParameterMixing = ParameterMixing(rate=0.1)
    seed: int = SEED

    def fit(self, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        Rows with a null ID or label are dropped, as are near-duplicates. If either class is
        missing, returns a constant model that gives every text the same score of at most 0.5.
        """
        binary_labels = labels.selectExpr("doc_id", "int(boolean(toxic)) AS label")
        sample = drop_near_duplicate_examples(
            sample_labelled_documents(
                documents, binary_labels, self.max_examples, self.seed
            )
        )
        n_clean, n_toxic = sample.selectExpr(
            "count_if(label = 0)", "count_if(label = 1)"
        ).first()
        if not (n_clean and n_toxic):
            bias = np.array([[0], [-math.log1p(n_clean)]])
            return ToxicityModel(
                TermVocabulary(
                    np.empty(0, np.int64), 0, 1, get_character_class_table()
                ),
                bias,
            )

        terms = self._choose_terms(sample, n_clean, n_toxic)
        schema = "terms binary, cue_counts array<bigint>"
        examples = map_last_column(sample, terms.packed, schema, _BATCH_BYTES)
        shape = (len(terms.hashes) + self.buckets + 1, 1 + self.factors)
        init_params = np.random.default_rng(self.seed).normal(0, 0.01, shape)
        init_params[:, 0], init_params[-1, 0] = 0, math.log(n_toxic / n_clean)
        penalties = np.full(shape, self.factor_penalty, float)
        penalties[: len(terms.hashes), 0] = self.weight_penalty
        grad_fn = partial(_compute_gradient, terms, penalties / (n_clean + n_toxic))
        return ToxicityModel(
            terms, self.optimizer.minimize(stored(examples), init_params, grad_fn)
        )

    def _choose_terms(
        self, sample: DataFrame, n_clean: int, n_toxic: int
    ) -> TermVocabulary:
        char_classes = get_character_class_table()

        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                rows, hashes, _ = _count_term_frequencies(
                    *hash_terms(chunk["text"], char_classes)
                )
                term_ids, terms = pd.factorize(hashes)
                term_label_ids = 2 * term_ids + chunk["label"].to_numpy()[rows]
                counts = np.bincount(term_label_ids, minlength=2 * len(terms))
                yield pa.record_batch(
                    {"term": terms, "clean": counts[::2], "toxic": counts[1::2]}
                )

        partial_counts = sample.mapInArrow(
            count_terms, "term bigint, clean bigint, toxic bigint"
        )
        sums = [F.sum(name).alias(name) for name in ("clean", "toxic")]
        counts = stored(
            partial_counts.groupBy("term").agg(*sums).where("clean + toxic > 1")
        )

        ll_present = _log_likelihood(col("clean"), col("toxic"))
        ll_absent = _log_likelihood(n_clean - col("clean"), n_toxic - col("toxic"))
        g_stat = 2 * (
            ll_present + ll_absent - _log_likelihood(lit(n_clean), lit(n_toxic))
        )
        is_cue = expr(f"toxic / {n_toxic} >= 2 * clean / {n_clean}") & (
            g_stat >= self.min_evidence
        )

        def get_top_terms(condition: Column, score: Column, limit: int) -> list[int]:
            ranked = counts.where(condition).orderBy(score.desc(), "term")
            return [row.term for row in ranked.take(limit)]

        cues = get_top_terms(is_cue, g_stat, self.max_cues)
        context = get_top_terms(~is_cue, expr("clean + toxic"), self.context_terms)
        return TermVocabulary(
            np.array(cues + context, np.int64), len(cues), self.buckets, char_classes
        )


def _log_likelihood(n_neg: Column, n_pos: Column) -> Column:
    """Return the log-likelihood of two class counts under their empirical proportions."""
    parts = [
        when(n > 0, n * log(n / (n_neg + n_pos))).otherwise(0) for n in (n_neg, n_pos)
    ]
    return parts[0] + parts[1]
