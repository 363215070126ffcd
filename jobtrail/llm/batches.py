"""Helpers for processing Arrow batches with NumPy in Spark tasks."""

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

_SLICE_BYTES = 1 << 18
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MiB, unless the session already configures a size.

    With the default of 64 MiB, the JVM and Python hold several off-heap copies of that size.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def text_of(column: str) -> Column:
    """Normalize a text column for task code: valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols``.

    Pruning the other columns avoids reading them and prevents name collisions.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("long"), text_of("text").alias("text"), *extra_cols
    )


def slice_rows_by_bytes(values: pa.Array) -> Iterator[slice]:
    """Split rows into slices of about 256 KiB of ``values``, without splitting any value.

    This bounds a task's working arrays by its longest text, regardless of Spark's batch size.
    """
    sizes = pc.binary_length(values).to_numpy().astype(np.int64)
    slice_ids = lengths_to_offsets(sizes)[:-1] // _SLICE_BYTES
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column using :func:`slice_rows_by_bytes`."""
    for batch in batches:
        for row_slice in slice_rows_by_bytes(batch["text"]):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    offsets = lengths_to_offsets(stops - starts)
    range_ids = offsets_to_segment_ids(offsets)
    return range_ids, np.arange(offsets[-1]) + (starts - offsets[:-1])[range_ids]


def gather_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ranges of ``values`` and return the result with the new offsets."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(len(indices))
    return values.take(indices), offsets


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` split at ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values`` split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_to_char_offsets(data: np.ndarray) -> np.ndarray:
    """Count the characters that start before each UTF-8 byte offset, including the end offset."""
    return lengths_to_offsets((data & 0xC0) != 0x80)


class _PickleByValue:
    """Wrapper that makes the standard broadcast pickler serialize this package's classes by value."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size. Each Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
