"""Conversions between Arrow list columns and NumPy matrices, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists of length ``width`` to a matrix with one row per list, mapping null to NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def to_list_array(matrix: np.ndarray, mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert each row to a list, mapping NaN to null. If ``mask`` is given, keep only elements where it is true."""
    mask = np.ones(matrix.shape, bool) if mask is None else mask
    offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(matrix[mask], from_pandas=True))
