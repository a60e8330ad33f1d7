"""A bitwise language model based on online logistic context mixing (Mahoney 2005).

Three predictors estimate the log-odds of each bit, using the last two bytes, the last four bytes
and the current word prefix as contexts. Their counts are aggregated per context over the whole
training corpus. A mixer sums the log-odds with weights selected by a gate, and an adaptive
probability map (APM) refines the result. Both are reset for each text and updated online, so a
score is independent of the other texts being scored and of the partitioning.

A context is identified by a 56-bit tag, and a (context, next byte) pair is encoded as
``tag << 8 | byte``. The most frequent contexts are broadcast as a lookup table, and the remaining
counts stay in a sharded DataFrame. Texts are scored in blocks. A block looks up each distinct rare
pair once and receives nine bytes of predictions, regardless of how much training data exists for
that context.

Each table slot covers one context and one nibble. Its sixteen cells initially count the nibble
values. They are then converted to a flag for whether the context is known, followed by the
log-odds at the fifteen internal nodes of the nibble's binary tree.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from ebbline.llm import parcels
from ebbline.llm.batches import (
    CHUNK_SIZE,
    Ragged,
    broadcast,
    chunks,
    map_last_column,
    use_small_batches,
)
from ebbline.llm.texts import sanitize_texts, text_or_empty
from ebbline.llm.token_counts import SPACE, to_token_bytes
from ebbline.runtime import stored

# Context lengths of the fixed-order predictors, and initial weights (the word predictor is last).
_ORDERS = (2, 4)
_TRUST = np.array([0.2, 0.35, 0.5], np.float32)
_PREDICTORS = len(_TRUST)
_GATES = 8

# The model is updated after each text segment, so many texts can be processed in lockstep.
# Segments grow with the number of bytes processed, as the weights converge.
_SHORTEST_STRETCH = 128
_LONGEST_STRETCH = 4096
_MIXER_RATE = 0.02
_MAP_RATE = 0.1

# The APM quantizes the mixed log-odds to these levels and learns an offset per band of levels.
_LEVELS_PER_UNIT, _TOP_LEVEL = 4, 48
_LEVELS = np.arange(-_TOP_LEVEL, _TOP_LEVEL + 1) / _LEVELS_PER_UNIT
_BANDS = np.sign(_LEVELS) * (
    np.minimum(abs(_LEVELS), 7).astype(int) == np.arange(8)[:, None]
)

_SALT = np.uint64(0x2545F4914F6CDD1D)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_LOGIT_UNIT = 1 / 12
_SEEN_FROM = 2
_PAIRS_BEFORE_FLUSH = 1 << 21
_CONTEXTS_AT_ONCE = 1 << 12
_BYTES_AT_ONCE = 1 << 14

# Width of a pair's prediction row: the log-odds of each of the eight bits, then a known flag.
_ODDS = 9

# The shard count for aggregation scales with corpus size. Shards are then merged for lookups.
_TEXT_PER_SHARD = 1 << 24
_PAIRS_PER_SHARD = 1 << 20
_TEXT_PER_BLOCK = 1 << 22
_BYTES_PER_ROW = 128


def _extract_byte_contexts(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's history and its position within the current word, capped at 7.

    The history packs the previous eight bytes of the same text, with the latest most significant.
    """
    size = len(texts.values)
    padded = np.concatenate([np.zeros(8, np.uint8), texts.values])
    history = np.ndarray(size, "<u8", padded, strides=(1,)).copy()
    for offset in range(8):
        positions = texts.bounds[:-1][texts.lengths > offset] + offset
        history[positions] &= np.uint64((1 << 64) - (1 << 64 - 8 * offset))
    in_word = padded[7 : size + 7] != SPACE
    in_word[texts.bounds[:-1]] = False
    word_pos = np.zeros(size, np.uint8)
    for _ in range(7):
        word_pos[1:] = (word_pos[:-1] + 1) * in_word[1:].view(np.uint8)
    return history, word_pos


def _split_nibbles(values: np.ndarray) -> np.ndarray:
    return np.stack([values >> 4, values & 15])


def _index_context_states(texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each byte's state id, and each state's per-predictor pairs and word position.

    A state is a byte together with its longest context. The other contexts are suffixes of it.
    """
    history, word_pos = _extract_byte_contexts(texts)
    keys = history >> 56 - 8 * np.maximum(word_pos, max(_ORDERS) - 1)
    for start in range(0, len(keys), _BYTES_AT_ONCE):
        span = slice(start, start + _BYTES_AT_ONCE)
        keys[span] += (
            word_pos[span].astype(np.uint16) << 8 | texts.values[span]
        ) * _SALT
        keys[span] *= _SPREAD
    state_ids, representatives = _group_hashes(keys)
    history, word_pos = history.take(representatives), word_pos.take(representatives)
    contexts = [history >> 64 - 8 * order for order in _ORDERS] + [
        history >> 56 - 8 * word_pos
    ]
    pairs = (
        contexts + np.arange(_PREDICTORS, dtype=np.uint64)[:, None] * _SALT
    ) * _SPREAD
    pairs.view(np.uint8)[:, ::8] = texts.values.take(representatives)
    return state_ids, pairs.view(np.int64), word_pos


def _group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a group id for each hash and a representative index for each group.

    Different hashes never share a group. Equal hashes do, unless a colliding hash has overwritten
    their bucket.
    """
    bits = len(hashes).bit_length()
    ids = np.arange(len(hashes), dtype=np.int32)
    buckets = np.empty(1 << bits, np.int32)
    group_ids = np.empty_like(ids)
    spans = [
        slice(start, start + _BYTES_AT_ONCE)
        for start in range(0, len(ids), _BYTES_AT_ONCE)
    ]
    for span in spans:
        buckets[(hashes[span] >> 64 - bits).view(np.int64)] = ids[span]
    for span in spans:
        candidates = buckets.take((hashes[span] >> 64 - bits).view(np.int64))
        group_ids[span] = np.where(
            hashes.take(candidates) == hashes[span], candidates, ids[span]
        )
    representatives = np.flatnonzero(group_ids == ids)
    ids[representatives] = np.arange(len(representatives))
    for span in spans:
        group_ids[span] = ids.take(group_ids[span])
    return group_ids, representatives


def _deduplicate_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs and the inverse indices that reconstruct the input."""
    flat = pairs.ravel()
    bits = pairs.size.bit_length()
    # Sorting keys with the index packed into the low bits is much faster than argsort, and leaves
    # the final argsort with nearly sorted input.
    packed_keys = (flat >> bits + 8 << 8 | flat & 255) << bits | np.arange(len(flat))
    order = np.sort(packed_keys) & (1 << bits) - 1
    presorted = flat.take(order)
    final_order = np.argsort(presorted, kind="stable")
    sorted_pairs = presorted.take(final_order)
    inverse = np.empty(len(flat), np.int32)
    is_run_start = _changes(sorted_pairs)
    inverse[order.take(final_order)] = is_run_start.cumsum(dtype=np.int32) - 1
    return sorted_pairs.compress(is_run_start), inverse.reshape(pairs.shape)


def _count_pairs(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs in the texts and their counts."""
    state_ids, pairs, _ = _index_context_states(texts)
    pairs, inverse = _deduplicate_pairs(pairs)
    counts = np.bincount(inverse.ravel(), np.tile(np.bincount(state_ids), _PREDICTORS))
    return pairs, counts.astype(np.int64)


def _changes(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    return np.diff(sorted_values, prepend=~sorted_values[:1]) != 0


def _counts_to_predictions(counts: np.ndarray) -> np.ndarray:
    """Convert slot counts to int8 predictions. Node ``i`` has children ``2i`` and ``2i + 1``."""
    slots = counts.reshape(-1, 16)
    cells = [slots.sum(axis=1, keepdims=True) >= _SEEN_FROM]
    for bit in range(4):
        smoothed_counts = slots.reshape(len(slots), 1 << bit, 2, -1).sum(axis=3) + 0.2
        cells.append(
            np.log(smoothed_counts[..., 1] / smoothed_counts[..., 0]) / _LOGIT_UNIT
        )
    return np.hstack(cells).round().clip(-127, 127).astype(np.int8).ravel()


def _init_weights() -> np.ndarray:
    """Return the initial mixer weights for each predictor and gate.

    A gate's bits encode whether the order-4 and word contexts are known, and whether the current
    word prefix is at least four bytes long.
    """
    gates = np.arange(_GATES)
    weights = np.tile(_TRUST[:, None], _GATES)
    weights[-2:] *= np.array([gates & 1, gates >> 1 & 1], np.float32)
    return weights * _TRUST.sum() / weights.sum(axis=0)


@dataclass(frozen=True)
class Slots:
    """Prediction lookup table for a set of contexts. Slot 0 is an empty fallback for unseen ones.

    A context has one slot for the high nibble, then a low-nibble slot for each high nibble seen
    after it. Its entry packs the index of its first slot above a 16-bit mask of those nibbles.
    """

    tags: np.ndarray
    entries: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, pairs: np.ndarray, counts: np.ndarray) -> "Slots":
        """Build the table from each context's complete pair counts, dropping duplicate pairs."""
        pairs, first_indices = np.unique(pairs, return_index=True)
        counts = counts[first_indices]
        is_start = _changes(pairs >> 8)
        high_nibbles = pairs >> 4 & 15
        lo_slots = np.cumsum(is_start) + np.cumsum(_changes(pairs >> 4))
        hi_slots = np.maximum.accumulate(is_start * (lo_slots - 1))
        starts = np.flatnonzero(is_start)
        table = np.zeros(16 * (lo_slots.max(initial=0) + 1), np.int8)
        for start, stop in pairwise([*starts[::_CONTEXTS_AT_ONCE], len(pairs)]):
            span = slice(start, stop)
            begin = 16 * hi_slots[start]
            end = 16 * (lo_slots[stop - 1] + 1)
            cells = np.append(
                hi_slots[span] << 4 | high_nibbles[span],
                lo_slots[span] << 4 | pairs[span] & 15,
            )
            sums = np.bincount(cells - begin, np.tile(counts[span], 2), end - begin)
            table[begin:end] = _counts_to_predictions(sums)
        entries = hi_slots[starts] << 16 | np.bitwise_or.reduceat(
            1 << high_nibbles, starts
        )
        return cls(pairs[starts] >> 8, np.append(entries, 0), table)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tags)

    def find(self, tags: np.ndarray) -> np.ndarray:
        """Return the index of each context tag, or -1 if it is not in the table."""
        return self._index.get_indexer(tags.ravel()).reshape(tags.shape)

    def read(
        self, numbers: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return slot cells 0-7 and 8-15 for both nibbles of each byte in ``values``.

        ``numbers`` holds the context index of each byte, as returned by ``find``.
        """
        entries = self.entries.take(numbers)
        nibble_bit = np.uint16(1) << (values >> 4)
        masks = entries.astype(np.uint16)
        hi_slots = entries >> 16
        lo_slots = (hi_slots + (np.bitwise_count(masks & nibble_bit - 1) + 1)) * (
            masks & nibble_bit != 0
        )
        # Reading a slot as two 64-bit words takes far fewer lookups than reading each cell.
        words = self.table.view("<u8")
        indices = 2 * np.stack([hi_slots, lo_slots], axis=-2)
        return words.take(indices), words[1:].take(indices)

    def odds(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a prediction row for each pair and a mask of pairs whose context is missing."""
        context_ids = self.find(pairs >> 8)
        values = pairs.astype(np.uint8)
        (first_word, second_word), paths = (
            self.read(context_ids, values),
            _split_nibbles(values) | 16,
        )
        odds = np.empty((_ODDS, len(pairs)), np.int8)
        for bit, nodes in enumerate((first_word, first_word, first_word, second_word)):
            odds[bit:8:4] = nodes >> (8 * (paths >> 4 - bit & 7)).astype(np.uint64)
            odds[bit:8:4] *= 2 * (paths >> 3 - bit & 1).view(np.int8) - 1
        odds[8] = first_word[0]
        return odds.T.copy(), context_ids < 0


@dataclass(frozen=True)
class ContextMixer:
    """A model holding a lookup table of common contexts and per-``shard`` counts of rare ones."""

    common: Slots
    rare: DataFrame | None = None
    shard_bits: int = 0

    @property
    def table(self) -> np.ndarray:
        """The cells of the broadcast lookup table."""
        return self.common.table

    @classmethod
    def fit(cls, documents: DataFrame, slot_bits: int = 20) -> "ContextMixer":
        """Fit the model by counting all (context, byte) pairs in the ``text`` column.

        The most frequent contexts are selected for broadcast, up to a total of ``2**slot_bits``
        pairs. Each pair needs at most 48 bytes: two slots, a tag and an entry. ``slot_bits``
        affects only the query plan, not the results.
        """
        if not 10 <= slot_bits <= 24:
            raise ValueError("slot_bits must lie from 10 to 24")
        use_small_batches(documents.sparkSession)
        shard_bits = parcels.shard_bits(
            _compute_corpus_size(documents), _TEXT_PER_SHARD
        )
        partial_counts = sanitize_texts(documents).mapInArrow(
            lambda batches: _count_partition_pairs(batches, shard_bits),
            "shard bigint, parcel binary",
        )
        schema = "shard bigint, level bigint, pairs bigint, parcel binary"
        counts = stored(
            partial_counts.groupBy("shard").applyInArrow(
                _pack_by_frequency_level, schema
            )
        )
        level_sizes = dict(counts.groupBy("level").sum("pairs").collect())
        capacity, max_rare_level = 1 << slot_bits, -1
        for level in sorted(level_sizes, reverse=True):
            if (capacity := capacity - level_sizes[level]) < 0:
                max_rare_level = level
                break
        common_counts = (
            counts.where(f"level > {max_rare_level}").select("parcel").toArrow()
        )
        common = Slots.of(*_merge_packed_counts(common_counts["parcel"].to_pylist()))
        if capacity >= 0:
            return cls(common)
        lookup_bits = min(
            parcels.shard_bits(sum(level_sizes.values()), _PAIRS_PER_SHARD), shard_bits
        )
        shard = shiftright("shard", shard_bits - lookup_bits).alias("shard")
        return cls(
            common,
            counts.where(f"level <= {max_rare_level}").select(shard, "parcel"),
            lookup_bits,
        )

    def measure(
        self,
        documents: DataFrame,
        metrics_func: Callable[[Ragged], Sequence[pa.Array | np.ndarray]],
        columns: str,
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``bits`` and the ``columns`` from ``metrics_func``."""
        texts = sanitize_texts(documents, "doc_id")
        columns = f"bits double, {columns}"
        common_bc = broadcast(documents.sparkSession, self.common)

        def compute_metrics(
            column: pa.Array, rare_odds: np.ndarray | None = None
        ) -> list:
            token_bytes = to_token_bytes(column)
            return [
                ContextMixer(common_bc.value).code_lengths(token_bytes, rare_odds),
                *metrics_func(token_bytes),
            ]

        if self.rare is None:
            return map_last_column(texts, compute_metrics, columns, 2 * CHUNK_SIZE)
        schema = StructType(
            [texts.schema["doc_id"], *StructType.fromDDL(columns).fields]
        )

        def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
            shard_odds = [
                *map(parcels.expanded, responses.sort_by("shard")["odds"].to_pylist())
            ]
            odds = np.concatenate([np.empty(0, np.int8), *shard_odds]).reshape(
                -1, _ODDS
            )
            metrics = compute_metrics(rows["text"].combine_chunks(), odds)
            return pa.table([rows["doc_id"], *metrics], names=schema.names)

        block = pmod(
            xxhash64("doc_id", "text"),
            lit(_compute_corpus_size(documents) // _TEXT_PER_BLOCK + 1),
        )
        # Lookup requests and scoring use the same grouping, so they share one shuffle.
        blocks = texts.withColumn("block", block).groupBy("block")
        responses = self._rare_odds(blocks, common_bc).groupBy("block")
        return blocks.cogroup(responses).applyInArrow(score_block, schema)

    def _rare_odds(self, blocks: GroupedData, common_bc: Broadcast) -> DataFrame:
        """Look up the ``odds`` of the sorted distinct rare pairs per ``block`` and ``shard``."""
        shard_bits = self.shard_bits

        def build_requests(rows: pa.Table) -> pa.Table:
            _, state_pairs, _ = _index_context_states(
                to_token_bytes(rows["text"].combine_chunks())
            )
            pairs = np.sort(
                np.concatenate([pd.unique(state_pairs[0]), *state_pairs[1:]])
            )
            pairs = pairs[_changes(pairs)]
            packed = parcels.pack_by_shard(
                shard_bits, pairs[common_bc.value.find(pairs >> 8) < 0]
            )
            return pa.table(
                packed | {"block": pa.repeat(rows["block"][0], len(packed["shard"]))}
            )

        requests = blocks.applyInArrow(
            build_requests, "shard bigint, parcel binary, block bigint"
        )
        return (
            requests.unionByName(self.rare, allowMissingColumns=True)
            .repartition("shard")
            .sortWithinPartitions("shard", asc_nulls_first("block"))
            .mapInArrow(
                _lookup_shard_requests, "block bigint, shard bigint, odds binary"
            )
        )

    def code_lengths(
        self, texts: Ragged, rare_odds: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the code length of each text in bits. Texts must be non-empty.

        ``rare_odds`` must have one row per distinct pair with a rare context, sorted by pair.
        """
        if rare_odds is None and self.rare is not None:
            raise ValueError("this model needs the odds of the texts' rare contexts")
        (state_ids, predictions), lengths = (
            self._predict(texts, rare_odds),
            texts.lengths,
        )
        weights = np.tile(_init_weights()[:, None, :], (1, len(texts), 1))
        apms = np.zeros((len(texts), len(_BANDS)))
        bits = np.zeros(len(texts))
        offset = 0
        while len(active_rows := np.flatnonzero(lengths > offset)):
            segment_size = min(max(offset // 3, _SHORTEST_STRETCH), _LONGEST_STRETCH)
            batch_size = _BYTES_AT_ONCE // segment_size
            for start in range(0, len(active_rows), batch_size):
                rows = active_rows[start : start + batch_size]
                sizes = np.minimum(lengths[rows] - offset, segment_size)
                spans = zip(
                    (texts.bounds[rows] + offset).tolist(), sizes.tolist(), strict=True
                )
                batch_states = np.concatenate(
                    [state_ids[pos : pos + size] for pos, size in spans]
                )
                segment_bits, weights[:, rows], apms[rows] = self._advance(
                    predictions.take(batch_states, axis=0),
                    sizes,
                    weights[:, rows],
                    apms[rows],
                )
                bits[rows] += segment_bits
            offset += segment_size
        return bits

    def _predict(
        self, texts: Ragged, rare_odds: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each byte's state id and a table of each state's predictor log-odds and gate."""
        state_ids, pairs, word_pos = _index_context_states(texts)
        pairs, inverse = _deduplicate_pairs(pairs)
        odds, missing = self.common.odds(pairs)
        if rare_odds is not None:
            odds[missing] = rare_odds
        state_odds = odds.take(inverse, axis=0)
        gates = (
            state_odds[-2, :, 8]
            + 2 * state_odds[-1, :, 8]
            + (word_pos & 4).view(np.int8)
        )
        words = [
            np.ascontiguousarray(logits).view("<i8") for logits in state_odds[..., :8]
        ]
        return state_ids, np.column_stack([*words, gates])

    def _advance(
        self, rows: np.ndarray, sizes: np.ndarray, weights: np.ndarray, apms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score each text's next segment and return code lengths and updated weights and APMs.

        All log-odds refer to the observed bit. The mixer and APM are odd functions, and gates
        depend only on earlier bytes, so the probabilities of a bit's two values still sum to 1.
        """
        text_ids = np.arange(len(sizes))
        words = rows.T.copy()
        inputs = (
            words[:-1, :, None]
            .view(np.int8)
            .transpose(0, 2, 1)
            .astype(np.float32, order="C")
        )
        gates = (text_ids * _GATES).repeat(sizes) + words[-1]
        gated_weights = weights.reshape(_PREDICTORS, -1).take(
            gates, axis=1
        ) * np.float32(_LOGIT_UNIT)
        mixed = np.einsum("pbn,pn->bn", inputs, gated_weights)
        mixed.clip(*_LEVELS[[0, -1]].tolist(), out=mixed)

        # Process one bit position at a time to keep the working arrays in the CPU cache.
        zero_bins = (
            (text_ids * len(_LEVELS) + _TOP_LEVEL).astype(np.float32).repeat(sizes)
        )
        histogram = np.zeros(len(sizes) * len(_LEVELS), np.int64)
        errors = np.empty_like(mixed)
        for logits, error in zip(mixed, errors, strict=True):
            np.rint(np.multiply(logits, _LEVELS_PER_UNIT, out=error), out=error)
            np.add.at(histogram, np.add(error, zero_bins, out=error).astype(np.intp), 1)
            np.exp(logits, out=error)
        np.reciprocal(np.add(errors, 1, out=errors), out=errors)
        histogram = histogram.reshape(len(sizes), -1)
        probs = 1 / (1 + np.exp(-_LEVELS - apms @ _BANDS))
        segment_bits = -np.vecdot(histogram, np.log2(probs))

        byte_grads = np.einsum("pbn,bn->pn", inputs, errors)
        grads = np.zeros((_PREDICTORS, weights[0].size))
        for grad, byte_grad in zip(grads, byte_grads, strict=True):
            np.add.at(grad, gates, byte_grad.astype(float))
        scale = sizes[:, None] ** -0.5
        steps = np.clip(
            _MIXER_RATE * _LOGIT_UNIT * scale * grads.reshape(weights.shape), -0.1, 0.1
        )
        apm_steps = np.clip(
            _MAP_RATE * scale * ((histogram * (1 - probs)) @ _BANDS.T), -1, 1
        )
        return segment_bits, weights + steps, np.clip(apms + apm_steps, -15, 15)


def _compute_corpus_size(documents: DataFrame) -> int:
    size = octet_length(text_or_empty()).cast("bigint") + _BYTES_PER_ROW
    return documents.select(F.sum(size)).first()[0] or 0


def _count_partition_pairs(
    batches: Iterator[pa.RecordBatch], shard_bits: int
) -> Iterator[pa.RecordBatch]:
    """Count the pairs in a partition, flushing partial counts whenever the buffer is full."""
    buffer = []
    for chunk in chunks(batches, _TEXT_PER_BLOCK):
        buffer.append(_count_pairs(to_token_bytes(chunk["text"])))
        if sum(len(counts) for _, counts in buffer[1:]) >= _PAIRS_BEFORE_FLUSH // 2:
            buffer = [_sum_counts(buffer)]
            if len(buffer[0][0]) >= _PAIRS_BEFORE_FLUSH:
                yield pa.record_batch(parcels.pack_by_shard(shard_bits, *buffer.pop()))
    if buffer:
        yield pa.record_batch(parcels.pack_by_shard(shard_bits, *_sum_counts(buffer)))


def _sum_counts(
    tallies: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    pairs, counts = map(np.concatenate, zip(*tallies, strict=True))
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    starts = np.flatnonzero(_changes(pairs))
    return pairs[starts], np.add.reduceat(counts[order], starts)


def _merge_packed_counts(payloads: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Unpack serialized counts and sum them by pair."""
    empty_counts = (np.empty(0, np.int64),) * 2
    return _sum_counts(
        [empty_counts, *(parcels.unpack(payload, 2) for payload in payloads)]
    )


def _pack_by_frequency_level(tallies: pa.Table) -> pa.Table:
    """Merge a shard's partial counts and pack them into one row per context frequency level."""
    pairs, counts = _merge_packed_counts(tallies["parcel"].to_pylist())
    is_context_start = _changes(pairs >> 8)
    context_totals = np.add.reduceat(counts, np.flatnonzero(is_context_start))
    levels = (8 * np.log2(context_totals)).astype(np.int16)[
        is_context_start.cumsum() - 1
    ]
    unique_levels, level_sizes = np.unique(levels, return_counts=True)
    level_indices = np.split(
        np.argsort(levels, kind="stable"), level_sizes.cumsum()[:-1]
    )
    return pa.table(
        {
            "shard": pa.repeat(tallies["shard"][0], len(unique_levels)),
            "level": unique_levels.astype(np.int64),
            "pairs": level_sizes,
            "parcel": [
                parcels.pack(pairs[indices], counts[indices])
                for indices in level_indices
            ],
        }
    )


def _lookup_shard_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve lookup requests against each shard's counts.

    Count rows have a null ``block`` and must precede the requests within each shard.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    responses, buffered_bytes = [], 0
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        counts, slots = [], None
        for row in shard_rows:
            if row["block"] is None:
                counts.append(row["parcel"])
                continue
            slots = slots or Slots.of(*_merge_packed_counts(counts))
            odds, _ = slots.odds(*parcels.unpack(row["parcel"]))
            payload = parcels.compress_array(odds)
            responses.append({"block": row["block"], "shard": shard, "odds": payload})
            if (buffered_bytes := buffered_bytes + len(payload)) >= CHUNK_SIZE:
                yield pa.RecordBatch.from_pylist(responses)
                responses, buffered_bytes = [], 0
    if responses:
        yield pa.RecordBatch.from_pylist(responses)
