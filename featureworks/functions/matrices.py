"""Conversions between Arrow columns and NumPy matrices, and pairwise distances between matrix rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def matrix_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row to a binary value, which Spark transfers much faster than a numeric array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def binary_to_matrix(blobs: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Deserialize a non-empty binary column to a matrix. This is the inverse of :func:`matrix_to_binary`."""
    blobs = blobs.cast(pa.binary())
    _, offset_buffer, data_buffer = blobs.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(blobs) + 1, 4 * blobs.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        .view(dtype)
        .reshape(len(blobs), -1)
    )


def iter_slices(length: int, batch_size: int) -> Iterator[slice]:
    """Split ``range(length)`` into slices of up to ``batch_size`` elements. Batch sizes below 1 are treated as 1."""
    batch_size = max(batch_size, 1)
    return (
        slice(start, min(start + batch_size, length))
        for start in range(0, length, batch_size)
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of ``left`` and ``right`` in double precision."""
    left = left.astype(np.float64, copy=False)
    right = right.astype(np.float64, copy=False)
    distances = left @ right.T
    distances *= -2
    distances += squared_norms(left)[:, None]
    distances += squared_norms(right)
    return np.maximum(distances, 0, out=distances)
