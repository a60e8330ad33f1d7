"""Pack sorted hashes into compressed blobs (parcels), far cheaper to shuffle than a row per hash.

Hashes are sharded by their leading bits, so each shard is a contiguous range of a sorted array.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

_SIZE_BYTES = 4
_MIN_SHARD_BITS = 6


def shard_bits(total_size: int, shard_size: int) -> int:
    """Return the number of prefix bits needed to limit shards to roughly ``shard_size``."""
    return max((total_size // shard_size).bit_length(), _MIN_SHARD_BITS)


def compress_array(array: np.ndarray) -> bytes:
    """Compress an array's row-major bytes with zstd and prepend the uncompressed size."""
    return array.nbytes.to_bytes(_SIZE_BYTES) + pa.compress(
        array.tobytes(), "zstd", asbytes=True
    )


def expanded(parcel: bytes) -> np.ndarray:
    """Decompress the output of ``compress_array`` into a flat byte array."""
    size = int.from_bytes(parcel[:_SIZE_BYTES])
    return np.frombuffer(
        pa.decompress(parcel[_SIZE_BYTES:], size, "zstd", asbytes=True), np.int8
    )


def pack(hashes: np.ndarray, *values: np.ndarray) -> bytes:
    """Delta-encode ascending 64-bit hashes and compress them with any associated integer arrays."""
    deltas = hashes.copy()
    deltas[1:] -= hashes[:-1]
    return compress_array(np.column_stack([deltas, *values]).view(np.int8).T)


def unpack(parcel: bytes, num_columns: int = 1) -> tuple[np.ndarray, ...]:
    """Decode the arrays passed to ``pack``. ``num_columns`` includes the hashes."""
    deltas, *values = (
        expanded(parcel).reshape(8 * num_columns, -1).T.copy().view(np.int64).T
    )
    return deltas.cumsum(), *values


def pack_by_shard(
    prefix_bits: int, hashes: np.ndarray, *values: np.ndarray
) -> dict[str, pa.Array]:
    """Return ``shard`` and ``parcel`` columns with one row per non-empty shard."""
    shards, starts = np.unique(hashes >> 64 - prefix_bits, return_index=True)
    parcels = [
        pack(*(column[start:stop] for column in (hashes, *values)))
        for start, stop in pairwise([*starts, len(hashes)])
    ]
    return {"shard": pa.array(shards), "parcel": pa.array(parcels, pa.binary())}
