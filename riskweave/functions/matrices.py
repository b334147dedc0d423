"""Conversions between Arrow columns and NumPy matrices, for use on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric lists to a matrix, one row per list. Nulls become NaN."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // len(lists))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column, one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialise each matrix row as float64 bytes, which Spark copies in bulk rather than element by element."""
    return pa.array(
        [row.tobytes() for row in matrix.astype(float, copy=False)], pa.binary()
    )


def unpack_rows(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserialise a non-empty column produced by :func:`pack_rows` into a matrix."""
    return np.frombuffer(b"".join(packed.to_pylist())).reshape(len(packed), -1)
