"""Helpers for converting between Arrow batches and flat NumPy arrays within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Process text in slices of about this size to bound memory usage and keep arrays in the CPU cache.
SLICE_BYTES = 1 << 18


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.empty(len(keys) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(keys[1:], keys[:-1], is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The final two halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``flatten_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and list offsets of a numeric list array. The array must not contain nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of ``flatten_list_array``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chunk_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Group consecutive segments into slices of at most ``max_size`` elements. A longer segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch], binary_col: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` bytes of the column ``binary_col``."""
    for batch in batches:
        for chunk in chunk_slices(
            flatten_binary_array(batch[binary_col])[1], target_bytes
        ):
            yield batch[chunk]


def batched_text_udf(
    func: Callable[..., pa.Array], return_type: str, target_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of its input columns. The first column must be binary."""

    def apply(*columns):
        chunks = chunk_slices(flatten_binary_array(columns[0])[1], target_bytes)
        return pa.concat_arrays(
            [func(*(values[chunk] for values in columns)) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``target_bytes`` each, keeping rows with the same key together."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        while batch.num_rows:
            keys = batch[key].to_numpy()
            row_capacity = max(
                0, int((target_bytes - buffered_bytes) * batch.num_rows / batch.nbytes)
            )
            last_key = (
                keys[min(row_capacity, len(keys) - 1)]
                if row_capacity or not buffer
                else buffer[-1][key][-1].as_py()
            )
            end = int(np.searchsorted(keys, last_key, "right"))
            if end:
                buffer.append(batch[:end])
                buffered_bytes += buffer[-1].nbytes
            batch = batch[end:]
            if batch.num_rows:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
