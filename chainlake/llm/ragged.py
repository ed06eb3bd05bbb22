"""Ragged array helpers for Arrow kernels. Row i of a flat `values` array is `values[bounds[i]:bounds[i + 1]]`."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# Target text size per kernel call, to bound the size of temporary arrays. A longer text is processed whole.
SLICE_BYTES = 1 << 20


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_numbers(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(integers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_bounds(integers)[bounds])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one concatenated array of indices."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def distinct_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, their counts within the row, and the new bounds."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[bounds] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, bounds),
    )


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each row into a binary value, which Spark transfers much faster than an array."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and bounds of a string or binary column. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    bounds = (
        lengths_to_bounds(pc.binary_length(column).to_numpy())
        // np.dtype(dtype).itemsize
    )
    if not bounds[-1]:
        return np.empty(0, dtype), bounds
    _, offsets, data = column.buffers()
    start_offset = np.frombuffer(offsets, np.int64, 1, 8 * column.offset)[0]
    return np.frombuffer(data, dtype, bounds[-1], start_offset), bounds


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(column).to_numpy(), lengths_to_bounds(
        pc.list_value_length(column).to_numpy()
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices that each cover about `SLICE_BYTES` of text."""
    starts = lengths_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(texts)]):
        yield slice(start, end)
    # Workers are reused across tasks, and an idle worker would otherwise hold on to Arrow's pooled memory.
    pa.default_memory_pool().release_unused()


def map_slices(
    kernel: Callable[..., pa.Array | np.ndarray], texts: pa.Array, *columns: pa.Array
) -> pa.Array:
    """Apply `kernel` to each slice and concatenate the results. The kernel must return one value per text."""
    results = (
        kernel(texts[rows], *(column[rows] for column in columns))
        for rows in text_slices(texts)
    )
    return pa.concat_arrays([pa.array(result) for result in results])
