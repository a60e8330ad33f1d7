"""Process Arrow batches as flat NumPy arrays, in chunks that bound per-task memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHUNK_SIZE = 1 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Fixed per-row overhead, so that chunks of empty rows are also bounded.
_ROW_SIZE = 128


@dataclass(frozen=True)
class Ragged:
    """Flattened variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split the values into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "Ragged":
        """Create a ragged array from the rows of a matrix."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Create a zero-copy byte view of a string or binary array that has no nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Create a ragged array from an Arrow list array, treating null lists as empty."""
        return cls.of_lengths(
            pc.list_flatten(lists).to_numpy(), _get_value_sizes(lists)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Sum ``amounts`` by row. The array must be aligned with ``values``."""
        non_empty_rows = np.flatnonzero(self.lengths)
        row_sums = np.add.reduceat(amounts, self.bounds[non_empty_rows], axis=0)
        totals = np.zeros((len(self), *amounts.shape[1:]), row_sums.dtype)
        totals[non_empty_rows] = row_sums
        return totals

    def to_lists(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert rows of bytes to an Arrow binary array."""
        offsets = pa.array(self.bounds, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _get_value_sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy()


def chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows whose last column holds about ``size`` bytes or list elements."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            _get_value_sizes(batch.columns[-1]) + _ROW_SIZE, dtype=np.int64
        )
        split_points = np.flatnonzero(np.diff(end_offsets // size)) + 1
        for start, stop in pairwise([0, *split_points.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)


def use_small_batches(spark: SparkSession) -> None:
    """Reduce the Arrow batch size, unless it is already configured for the session.

    Spark's default suits short rows. With text data, the JVM and Python buffers use hundreds of
    megabytes per executor.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 8 * CHUNK_SIZE)


def map_last_column(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    output_ddl: str,
    size: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply ``func`` to the last column in chunks, replacing it with the ``output_ddl`` columns."""
    use_small_batches(df.sparkSession)
    schema = StructType(
        [*df.schema.fields[:-1], *StructType.fromDDL(output_ddl).fields]
    )
    names = schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, size):
            *passthrough_columns, last_column = chunk.columns
            yield pa.record_batch(
                [*passthrough_columns, *func(last_column)], names=names
            )

    return df.mapInArrow(map_batches, schema)


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its code, so executors do not need this library installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
