"""Byte pair encoding (BPE) merges: the lowest rank merges first, and ties go to the leftmost."""

import base64
import heapq
from collections.abc import Iterable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from ebbline.llm.batches import Ragged

_NO_MERGE = np.iinfo(np.int32).max
_MAX_SHORT_PIECE_BYTES = 48
_PIECE_CACHE_SIZE = 1 << 18


def parse_ranks(lines: Iterable[bytes | str]) -> dict[bytes, int]:
    """Parse token ranks from ``.tiktoken`` lines, each a base64 token, a space and a rank."""
    entries = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class Vocabulary:
    """A BPE vocabulary indexed by rank, with a bounded cache of merged short pieces."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._ranks = dict(ranks)
        self._byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(list(pair_ranks), np.int64)
        self._pair_ranks = np.array([*pair_ranks.values(), _NO_MERGE])
        self._cache: dict[bytes, bytes] = {}

    def spell(self, ids: np.ndarray) -> Ragged:
        """Decode each token id to its bytes."""
        in_range = not len(ids) or 0 <= ids.min() <= ids.max() < len(self.tokens)
        if not in_range or (token_bytes := self.tokens.take(ids)).null_count:
            raise ValueError("a token id is not in the vocabulary")
        return Ragged.of_bytes(token_bytes)

    def merge(self, pieces: Ragged) -> Ragged:
        """Encode each piece as token ids, merging each distinct piece at most once."""
        dict_encoded = pieces.to_binary().dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        packed_ids = list(map(self._cache.get, distinct_pieces))
        short_indices = []
        for i in [i for i, ids in enumerate(packed_ids) if ids is None]:
            piece = distinct_pieces[i]
            if piece in self._ranks:
                packed_ids[i] = self._cache[piece] = np.int32(
                    self._ranks[piece]
                ).tobytes()
            elif len(piece) > _MAX_SHORT_PIECE_BYTES:
                packed_ids[i] = np.array(self._merge_long(piece), np.int32).tobytes()
            else:
                short_indices.append(i)
        if len(self._cache) > _PIECE_CACHE_SIZE:
            self._cache.clear()
        short_pieces = Ragged.of_bytes(
            dict_encoded.dictionary.take(np.array(short_indices, int))
        )
        for i, ids in zip(short_indices, self._merge_short(short_pieces), strict=True):
            packed_ids[i] = self._cache[distinct_pieces[i]] = ids
        merged = Ragged.of_bytes(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return Ragged(merged.values.view(np.int32), merged.bounds // 4)

    def _merge_short(self, pieces: Ragged) -> np.ndarray:
        """Merge a batch of pieces as the rows of a matrix that shrinks by one column per step."""
        packed_ids = np.empty(len(pieces), object)
        lengths = pieces.lengths
        max_length = lengths.max(initial=0)
        rows, symbols = np.empty(0, int), np.empty((0, max_length), int)
        for width in range(max_length, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            piece_bytes = pieces.values[
                pieces.bounds[new_rows, None] + np.arange(width)
            ]
            rows = np.concatenate([rows, new_rows])
            symbols = np.concatenate([symbols, self._byte_ranks[piece_bytes]])

            pairs = symbols[:, :-1] << 32 | symbols[:, 1:]
            ranks = np.full(symbols.shape, _NO_MERGE)
            pair_indices = self._pairs.get_indexer(pairs.ravel())
            ranks[:, :-1] = self._pair_ranks[pair_indices].reshape(pairs.shape)
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), merge_pos]
            done = min_ranks == _NO_MERGE
            packed_ids[rows[done]] = (
                symbols[done].astype(np.int32).view(f"V{4 * width}").ravel()
            )

            rows, symbols, merge_pos, min_ranks = (
                x[~done] for x in (rows, symbols, merge_pos, min_ranks)
            )
            symbols = np.where(
                np.arange(width - 1) < merge_pos[:, None],
                symbols[:, :-1],
                symbols[:, 1:],
            )
            symbols[np.arange(len(rows)), merge_pos] = min_ranks
        return packed_ids

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge a piece of any length in ``O(n log n)`` time, using a heap and a linked list."""
        size = len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < size:
                if (rank := self._ranks.get(piece[start : ends[middle]])) is not None:
                    heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(start)
                push_candidate(prev_starts[start])
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]
