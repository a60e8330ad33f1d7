"""Text likelihood scoring with a context-mixing model and a unigram baseline."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from ebbline.functions.formulas import number
from ebbline.llm.batches import Ragged, broadcast
from ebbline.llm.context_mixing import ContextMixer
from ebbline.llm.token_counts import split_tokens, compute_token_counts
from ebbline.runtime import stored

_MAX_COMMON_TOKEN_LENGTH = 32
_METRICS_SCHEMA = """n_bytes bigint, n_tokens bigint, n_common bigint,
    common_log_counts double, rare array<binary>"""


@dataclass(frozen=True)
class LanguageModel:
    """A context mixer and a token count table, both fitted on the same corpus."""

    mixer: ContextMixer
    counts: DataFrame

    @classmethod
    def fit(cls, documents: DataFrame, slot_bits: int = 20) -> "LanguageModel":
        """Train on every full ``text``. With no training data, every byte costs eight bits.

        Every context keeps its own counts; ``slot_bits`` only limits how many are broadcast.
        """
        return cls(
            ContextMixer.fit(documents, slot_bits),
            stored(compute_token_counts(documents)),
        )

    def score(self, documents: DataFrame, common_tokens: int = 1 << 21) -> DataFrame:
        """Score each (``doc_id``, ``text``) row.

        Short tokens with a relative frequency above ``1 / common_tokens`` are broadcast, so the
        broadcast holds fewer than ``common_tokens`` tokens. This removes the hot keys from the join
        that looks up all other token counts. The setting affects the query plan, never the result.

        Null and empty texts consist of only the end token. Long texts are scored in full. Every
        input row produces one output row, including duplicates and rows with a null id. Empty input
        returns no rows, and other columns are ignored.

        Returns:
            ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
            ``base_score`` (unigram log10 probability with add-one smoothing), ``score``
            (context-mixing log10 probability) and ``bits_per_byte``.
        """
        total_tokens, vocab_size = self.counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        common_filter = f"count > {total_tokens // common_tokens} AND length(token) <= {_MAX_COMMON_TOKEN_LENGTH}"
        metrics_df = self._measure(
            documents, self.counts.filter(common_filter).toArrow()
        )
        indexed_df = stored(metrics_df.withColumn("row", monotonically_increasing_id()))
        # Only the hash is a join key, since integers sort much faster. The bytes must still match.
        join_condition = expr(
            "xxhash64(met) = xxhash64(token) AND met >= token AND met <= token"
        )
        rare_stats_df = (
            indexed_df.selectExpr("row", "explode(rare) AS met")
            .join(self.counts, join_condition)
            .groupBy("row")
            .agg(expr("count(*) AS known"), expr("sum(log10(count + 1)) AS log_counts"))
        )
        log_counts = "common_log_counts + coalesce(log_counts, 0)"
        return indexed_df.join(rare_stats_df, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_common + coalesce(known, 0) AS n_known",
            f"{total_tokens}L AS train_tokens",
            f"{log_counts} - n_tokens * {number(math.log10(total_tokens + vocab_size + 1))} AS base_score",
            f"bits * {number(-math.log10(2))} AS score",
            "bits / n_bytes AS bits_per_byte",
        )

    def _measure(self, documents: DataFrame, common_counts: pa.Table) -> DataFrame:
        """Compute all per-text metrics except the counts of the ``rare`` tokens."""
        log_counts = np.append(np.log10(common_counts["count"].to_numpy() + 1), 0)
        common_tokens = common_counts["token"].combine_chunks().cast(pa.binary())
        broadcast_lookup = broadcast(
            documents.sparkSession, (common_tokens, log_counts)
        )

        def compute_metrics(texts: Ragged) -> list[pa.Array | np.ndarray]:
            lookup_tokens, lookup_log_counts = broadcast_lookup.value
            tokens, bounds = split_tokens(texts)
            indices = Ragged(
                pc.index_in(tokens, lookup_tokens).fill_null(-1).to_numpy(), bounds
            )
            n_common = indices.sums(indices.values >= 0)
            rare_bounds = np.append(0, np.cumsum(indices.lengths - n_common)).astype(
                np.int32
            )
            return [
                texts.lengths,
                indices.lengths,
                n_common,
                indices.sums(lookup_log_counts[indices.values]),
                pa.ListArray.from_arrays(
                    rare_bounds, tokens.filter(indices.values < 0)
                ),
            ]

        return self.mixer.measure(documents, compute_metrics, _METRICS_SCHEMA)
