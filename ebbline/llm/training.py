"""Train small text classifiers on a bounded sample of labelled documents."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from ebbline.llm.batches import Ragged, map_last_column
from ebbline.llm.texts import sanitize_texts
from ebbline.operators.sampling import SEED
from ebbline.runtime import stored

GradientFn = Callable[[np.ndarray, pa.Table], np.ndarray]


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int, seed: int = SEED
) -> DataFrame:
    """Return the distinct (``label``, ``text``) pairs from a seeded sample of labelled documents.

    Rows of ``labels`` with a null ``doc_id`` or ``label`` are dropped. ``max_examples`` caps the
    sample and therefore the broadcast size. The ``draw`` column is a pseudo-random sort key.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    matched = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled = matched.orderBy(xxhash64(lit(seed), "doc_id"), "label").limit(
        max_examples
    )
    texts = documents.select("doc_id", "text").join(
        broadcast(stored(sampled)), "doc_id"
    )
    deduped = sanitize_texts(texts, "label").distinct()
    return stored(
        deduped.select(xxhash64(lit(seed), "label", "text").alias("draw"), "*")
    )


def drop_near_duplicate_examples(sample: DataFrame) -> DataFrame:
    """Reduce ``sample_labelled_documents`` output to about one text per label and MinHash cluster.

    Otherwise, incidental words in a large near-duplicate cluster would appear to predict its label.
    """
    sketched = map_last_column(
        sample, _compute_minhash_sketches, "sketches array<bigint>"
    )
    bands = sketched.selectExpr("draw", "label", "explode(sketches) AS sketch")
    clustered = bands.selectExpr(
        "draw", "min(draw) OVER (PARTITION BY label, sketch) AS leader"
    )
    duplicates = stored(clustered.filter("draw > leader").select("draw"))
    return sample.join(broadcast(duplicates), "draw", "left_anti")


def _compute_minhash_sketches(texts: pa.Array) -> list[pa.Array]:
    """Compute four LSH band keys per text, each from two MinHashes of its 32-byte shingles."""
    data = Ragged.of_bytes(pc.utf8_rpad(texts, 33))
    shingles = np.ndarray(
        (len(data.values) - 31, 4), "<u8", data.values, strides=(1, 8)
    )
    coeffs = np.random.default_rng(0).integers(0, 1 << 64, 12, np.uint64) | 1
    hashes = shingles @ coeffs[:4]
    hashes ^= hashes >> 32
    bounds = np.column_stack([data.bounds[:-1], data.bounds[1:] - 32]).ravel()
    minhashes = np.column_stack(
        [np.minimum.reduceat(hashes * c, bounds)[::2] for c in coeffs[4:]]
    )
    band_keys = (minhashes[:, :4] ^ minhashes[:, 4:]).view(np.int64)
    return [Ragged.of_matrix(band_keys).to_lists()]


@dataclass(frozen=True)
class ParameterMixing:
    """Mini-batch Adam run on shards in parallel, with parameters averaged after each epoch.

    See McDonald, Hall and Mann (2010). Shards and batches are derived from the ``draw`` column, so
    the result is deterministic across clusters and task retries.
    """

    passes: int = 3
    steps: int = 200
    batch_rows: int = 64
    slice_rows: int = 8_192
    rate: float = 0.05

    def minimize(
        self, examples: DataFrame, init_params: np.ndarray, grad_fn: GradientFn
    ) -> np.ndarray:
        """Minimise the loss from ``init_params``, using ``grad_fn(parameters, batch)``."""
        num_shards = math.ceil(examples.count() / self.slice_rows)
        shards = examples.withColumn("slice", pmod("draw", lit(num_shards))).groupBy(
            "slice"
        )
        parameters = init_params
        for epoch in range(self.passes):
            train_shard = self._descent(parameters, grad_fn, epoch)
            shard_results = sorted(
                shards.applyInArrow(train_shard, "parameters binary").collect()
            )
            mean = np.mean(
                [np.frombuffer(row.parameters) for row in shard_results], axis=0
            )
            parameters = mean.reshape(init_params.shape)
        return parameters

    def _descent(
        self, init_params: np.ndarray, grad_fn: GradientFn, epoch: int
    ) -> Callable[[pa.Table], pa.Table]:
        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("draw").combine_chunks()
            rng = np.random.default_rng(epoch)
            batches = np.resize(
                rng.permutation(len(shard)), (self.steps, self.batch_rows)
            )
            parameters = init_params.copy()
            m = np.zeros_like(init_params)
            v = np.zeros_like(init_params)
            for step, batch_indices in enumerate(batches, 1):
                grad = grad_fn(parameters, shard.take(batch_indices))
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                denom = np.sqrt(v / (1 - 0.99**step)) + 1e-4
                lr_decay = 1 - (epoch + (step - 1) / self.steps) / self.passes
                parameters -= self.rate * lr_decay * m / (1 - 0.9**step) / denom
            return pa.table({"parameters": [parameters.tobytes()]})

        return train_shard
