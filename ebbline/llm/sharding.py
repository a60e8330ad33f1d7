"""Reproducibly shuffle rows into shards using a Feistel permutation in pure Spark SQL.

The square-domain cipher and cycle walking follow Black and Rogaway, "Ciphers with
arbitrary finite domains" (2002).
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from ebbline.functions.formulas import quote_identifier
from ebbline.llm.tables import pack_row
from ebbline.operators.joins import union_all
from ebbline.operators.ordering import with_rank
from ebbline.operators.sampling import SEED
from ebbline.runtime import stored

_CIPHER_ROUNDS = 6


def assign_shards(
    df: DataFrame,
    num_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    seed: int = SEED,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns giving each row's position in a seeded global shuffle.

    Rows are numbered by ``order_by`` across range partitions, and the row numbers are permuted.
    Position ``p`` maps to slot ``p // num_shards`` of shard ``p % num_shards``, so slots are
    contiguous and shard row counts differ by at most one. Input partitioning has no effect.

    Nulls sort first. Rows that tie on ``order_by``, including duplicates, get distinct positions,
    and the assignment is nondeterministic only among those rows. Text is passed through without
    being inspected. Empty input produces no rows. Existing ``shard`` and ``slot`` columns are
    replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    # The tie-breaker lets range partitioning split a long run of equal keys.
    packed = stored(df.select(pack_row(), monotonically_increasing_id().alias("tie")))
    ranked = with_rank(
        packed, [*(f"row.{quote_identifier(name)}" for name in order_by), "tie"]
    )
    shuffled = permute(
        ranked.selectExpr("row", "rank - 1 AS position"), packed.count(), seed
    )
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return shuffled.selectExpr(
        *(f"row.{quote_identifier(name)}" for name in passthrough_columns),
        f"int(position % {num_shards}) AS shard",
        f"position DIV {num_shards} AS slot",
    )


def permute(df: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Apply a seeded permutation of ``range(size)`` to the ``position`` of each ``row``.

    The cipher permutes the smallest square domain that covers the range. The few out-of-range
    positions are re-encrypted until they are in range (cycle walking). This always terminates
    because each one lies on a cycle that includes its original position.
    """
    radix = math.isqrt(max(size - 1, 0)) + 1
    pending, completed = df, []
    while not completed or not pending.isEmpty():
        encrypted = stored(_encrypt_positions(pending, radix, seed))
        completed.append(encrypted.filter(f"position < {size}"))
        pending = encrypted.filter(f"position >= {size}")
    return union_all(completed)


def _encrypt_positions(df: DataFrame, radix: int, seed: int) -> DataFrame:
    halves = df.selectExpr(
        "row", f"position DIV {radix} AS high", f"position % {radix} AS low"
    )
    for round_index in range(_CIPHER_ROUNDS):
        round_hash = f"pmod(xxhash64({seed}L, {round_index}, low), {radix})"
        halves = halves.selectExpr(
            "row", "low AS high", f"(high + {round_hash}) % {radix} AS low"
        )
    return halves.selectExpr("row", f"high * {radix} + low AS position")


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, sorted by slot within and across files."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
