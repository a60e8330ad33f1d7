"""NumPy linear algebra on Arrow batches, for operations poorly suited to column expressions."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from ebbline.functions.formulas import number, quote_identifier

MatrixFunction = Callable[[np.ndarray], np.ndarray]


def to_double_array(columns: Sequence[str], fill: float | None = None) -> Column:
    """Combine the columns into an array of doubles, replacing nulls with ``fill``."""
    elements = ", ".join(
        f"coalesce(double({quote_identifier(name)}), {number(fill)})"
        for name in columns
    )
    return expr(f"CAST(array({elements}) AS ARRAY<DOUBLE>)")


def as_matrix(rows: pa.ListArray) -> np.ndarray:
    """Convert a batch of equal-length arrays to a matrix. Nulls become NaN."""
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def map_rows(array_col: Column, func: MatrixFunction) -> Column:
    """Apply a matrix function to each batch of an array column. It must preserve the row count."""

    @arrow_udf("array<double>")
    def transform_batch(rows: pa.Array) -> pa.Array:
        result = np.asarray(func(as_matrix(rows)), dtype=float)
        offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return transform_batch(array_col)


def sum_over_rows(
    rows: DataFrame, statistic: MatrixFunction, shape: Sequence[int]
) -> np.ndarray:
    """Sum an additive, fixed-shape statistic over a DataFrame with a single array column.

    Each partition computes a partial sum and Spark merges them element-wise, so the data collected
    to the driver is bounded by ``shape`` regardless of the number of rows or partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += statistic(as_matrix(batch.column(0)))
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "amount": total.ravel()[indices]})

    partial_sums = rows.toDF("row").mapInArrow(
        sum_partition, "cell bigint, amount double"
    )
    sums = partial_sums.groupBy("cell").agg(expr("sum(amount) AS amount")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    return result
