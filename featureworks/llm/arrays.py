"""NumPy and Arrow helpers for ragged arrays, stored as a flat array of values plus segment offsets."""

from __future__ import annotations

import itertools
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if len(values) == 0:
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. Integer sums are exact."""
    return segment_reduce(
        np.add, values.astype(np.int64) if values.dtype == bool else values, offsets, 0
    )


def segment_reduce(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float
) -> np.ndarray:
    """Reduce each segment with a ufunc such as ``np.maximum``, returning ``fill_value`` for empty segments."""
    non_empty = offsets[1:] > offsets[:-1]
    result = np.full(len(non_empty), fill_value, values.dtype)
    result[non_empty] = ufunc.reduceat(values[: offsets[-1]], offsets[:-1][non_empty])
    return result


def segment_value_counts(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each segment, their counts, and the segment offsets of the result."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def lookup_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is missing."""
    if len(sorted_keys) == 0:
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window, using O(log ``window_size``) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def pad_segments(
    values: np.ndarray, offsets: np.ndarray, width: int, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Surround each segment with ``width`` padding values so that no sliding window spans two segments.

    Returns the padded array and the new index of each original value.
    """
    indices = np.arange(len(values)) + np.repeat(
        width * np.arange(1, len(offsets)), np.diff(offsets)
    )
    padded = np.full(len(values) + width * len(offsets), pad_value, values.dtype)
    padded[indices] = values
    return padded, indices


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.Array:
    """Build an Arrow struct array from a mapping of field names to arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def from_list_array(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Return the rows of a numeric Arrow list column as views into a single NumPy array."""
    list_array = column.combine_chunks()
    values = list_array.values.to_numpy()
    offsets = list_array.offsets.to_pylist()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each segment of 64-bit values to binary, avoiding per-element overhead in a shuffle.

    Bytes are grouped by significance, lowest first (byte stream split), so that similar values compress well.
    """
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return pa.array(
        [
            planes[:, start:end].tobytes()
            for start, end in itertools.pairwise(offsets.tolist())
        ],
        pa.binary(),
    )


def unpack(column: pa.ChunkedArray) -> np.ndarray:
    """Deserialise a non-empty column produced by :func:`pack` into one flat array."""
    planes = np.hstack(
        [
            np.frombuffer(packed, np.uint8).reshape(8, -1)
            for packed in column.to_pylist()
        ]
    )
    return np.stack(list(planes), axis=1).view(np.int64).ravel()


def flatten_strings(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an Arrow string column and the offsets of its strings."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
