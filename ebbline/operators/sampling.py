"""Seeded stratified splits and folds with exact class sizes, which ``sampleBy`` only approximates.

The input must have one row per ``user_id`` and a 0/1 ``churn`` label. It is read more than once.
"""

import math

from pyspark.sql import DataFrame

from ebbline.functions.events import seeded_hash
from ebbline.functions.formulas import derive_columns, number
from ebbline.operators.ordering import with_rank

SEED = 42
FOLDS = 5
VALID_SHARE = 0.2

# Number of leading bits of a uniform hash used to split each class into evenly sized buckets.
_BLOCK_BITS = 12


def stratified_split(
    users: DataFrame,
    valid_share: float = VALID_SHARE,
    sample_size: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``part`` column that assigns each user to ``train`` or ``valid``.

    The validation set gets ``valid_share`` of each class, rounded to the nearest user. If
    ``sample_size`` is set, also add ``in_sample``, which flags a stratified sample of that many
    training users (or all of them, if there are fewer).
    """
    valid_size = f"floor(group_size * {number(valid_share)} + 0.5D)"
    columns = {"part": f"IF(rank <= {valid_size}, 'valid', 'train')"}
    if sample_size is not None:
        negatives, positives = _stratified_sample_sizes(users, valid_share, sample_size)
        class_sample_size = f"IF(churn = 1, {positives}, {negatives})"
        columns["in_sample"] = f"rank - {valid_size} BETWEEN 1 AND {class_sample_size}"
    return derive_columns(_shuffle_classes(users, seed, "split"), columns).select(
        *users.columns, *columns
    )


def stratified_folds(
    users: DataFrame, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 0-based ``fold`` column. Fold sizes differ by at most one, per class and in total."""
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    # Assign the classes round-robin in opposite directions to spread their remainders across folds.
    fold_expr = f"int(pmod(IF(churn = 1, -rank, rank - 1), {folds}))"
    shuffled = _shuffle_classes(users, seed, f"{folds} folds")
    return derive_columns(shuffled, {"fold": fold_expr}).select(*users.columns, "fold")


def _shuffle_classes(users: DataFrame, seed: int, salt: str) -> DataFrame:
    hashed = derive_columns(users, {"_draw": seeded_hash(seed, salt, "user_id")})
    bucket_expr = f"shiftright(_draw, {64 - _BLOCK_BITS})"
    return with_rank(hashed, ["_draw", "user_id"], ["churn"], bucket_expr)


def _stratified_sample_sizes(
    users: DataFrame, valid_share: float, sample_size: int
) -> tuple[int, int]:
    class_sizes = users.selectExpr("count_if(churn = 0)", "count_if(churn = 1)").first()
    negatives, positives = (
        size - math.floor(size * valid_share + 0.5) for size in class_sizes
    )
    if negatives + positives <= sample_size:
        return negatives, positives
    sampled_positives = round(sample_size * positives / (negatives + positives))
    return sample_size - sampled_positives, sampled_positives
