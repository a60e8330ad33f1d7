"""Soft domain classification of texts, using softmax regression on hashed byte bigrams."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from ebbline.llm.batches import Ragged, map_last_column
from ebbline.llm.texts import sanitize_texts
from ebbline.llm.training import ParameterMixing, sample_labelled_documents
from ebbline.operators.sampling import SEED
from ebbline.runtime import stored

UNKNOWN_DOMAIN = "unknown"

_BUCKET_BITS = 9
_NUM_FEATURES = (1 << _BUCKET_BITS) + 1


def _features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative bigram bucket frequencies, plus a bias."""
    text_bytes = Ragged.of_bytes(texts)
    prev_bytes = np.roll(text_bytes.values, 1).astype(np.uint32)
    prev_bytes[text_bytes.bounds[:-1][text_bytes.lengths > 0]] = 0
    buckets = (prev_bytes << 8 | text_bytes.values) * np.uint32(
        0x9E3779B1
    ) >> 32 - _BUCKET_BITS
    counts = np.bincount(
        text_bytes.owners() * _NUM_FEATURES + buckets,
        minlength=len(text_bytes) * _NUM_FEATURES,
    )
    features = np.sqrt(
        counts.reshape(-1, _NUM_FEATURES) / np.maximum(text_bytes.lengths, 1)[:, None]
    )
    features[:, -1] = 1
    return features.astype(np.float32)


def _as_lists(matrix: np.ndarray) -> list[pa.Array]:
    return [Ragged.of_matrix(matrix).to_lists()]


def _compute_posteriors(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = np.einsum("tf,df->td", features, weights)
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _compute_gradient(decay: float, weights: np.ndarray, batch: pa.Table) -> np.ndarray:
    features = Ragged.of_lists(batch["features"]).values.reshape(-1, _NUM_FEATURES)
    errors = _compute_posteriors(features, weights)
    errors[np.arange(len(batch)), batch["label"].to_numpy()] -= 1
    return np.einsum("td,tf->df", errors, features) / len(batch) + decay * weights


@dataclass(frozen=True)
class DomainModel:
    """A fitted domain classifier: the sorted domain names and one row of weights per domain."""

    domains: Sequence[str]
    weights: np.ndarray

    def posteriors(self, documents: DataFrame, *columns: str) -> DataFrame:
        """Return ``columns`` and a ``posterior`` array for each full ``text``, in domain order."""
        return map_last_column(
            sanitize_texts(documents, *columns),
            lambda texts: _as_lists(
                _compute_posteriors(_features(texts), self.weights)
            ),
            "posterior array<double>",
        )


@dataclass(frozen=True)
class DomainClassifier:
    """Classifier training settings. Fitting uses at most ``max_examples`` labelled documents."""

    max_examples: int = 20_000
    penalty: float = 0.01
    optimizer: ParameterMixing = ParameterMixing(rate=0.2)
    seed: int = SEED

    def fit(self, documents: DataFrame, labels: DataFrame) -> DomainModel:
        """Train on the documents that have a domain in ``labels`` (``doc_id``, ``domain``).

        If no documents are labelled, the model has the single domain ``unknown``.
        """
        labels_df = labels.selectExpr("doc_id", "string(domain) AS label")
        sample_df = sample_labelled_documents(
            documents, labels_df, self.max_examples, self.seed
        )
        label_counts = dict(sample_df.groupBy("label").count().collect())
        domains = sorted(label_counts) or [UNKNOWN_DOMAIN]
        initial_weights = np.zeros((len(domains), _NUM_FEATURES))
        if len(domains) == 1:
            return DomainModel(domains, initial_weights)
        indexed_df = sample_df.withColumn(
            "label", array_position(lit(domains), col("label")) - 1
        )
        train_df = map_last_column(
            indexed_df,
            lambda texts: _as_lists(_features(texts)),
            "features array<float>",
        )
        gradient_fn = partial(
            _compute_gradient, self.penalty / sum(label_counts.values())
        )
        return DomainModel(
            domains,
            self.optimizer.minimize(stored(train_df), initial_weights, gradient_fn),
        )
