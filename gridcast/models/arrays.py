"""Conversion and serialization helpers for storing NumPy arrays in Spark rows."""

from __future__ import annotations

import io
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into a single ``array<double>`` column."""
    return F.expr(
        f"array({', '.join(f'CAST(`{name}` AS double)' for name in columns)})"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a :func:`to_double_array` column to a matrix, with NaN for nulls and infinities."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.where(np.isfinite(flat), flat, np.nan).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array, replacing NaN with null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def to_planes(numbers: np.ndarray) -> np.ndarray:
    """ZigZag-encode signed integers into byte planes, ``[byte, ...]``, dropping unused high bytes.

    The high bytes of small values then form runs of zeros, which compress well during a shuffle.
    """
    zigzag = (numbers << 1 ^ numbers >> 8 * numbers.itemsize - 1).view(
        f"u{numbers.itemsize}"
    )
    n_bytes = max(1, (int(zigzag.max(initial=0)).bit_length() + 7) // 8)
    planes = np.empty((n_bytes, *numbers.shape), np.uint8)
    for plane in planes:
        plane[:] = zigzag
        zigzag >>= 8
    return planes


def from_planes(planes: np.ndarray) -> np.ndarray:
    """Decode the byte planes from :func:`to_planes` back into signed integers."""
    itemsize = 4 if len(planes) <= 4 else 8
    zigzag = planes[-1].astype(f"u{itemsize}")
    for plane in planes[-2::-1]:
        zigzag <<= 8
        zigzag |= plane
    return (zigzag >> 1 ^ -(zigzag & 1)).view(f"i{itemsize}")


def serialize_arrays(arrays: Mapping[str, np.ndarray]) -> bytes:
    """Serialize named arrays to bytes in NumPy's ``.npz`` format."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def deserialize_arrays(data: bytes) -> dict[str, np.ndarray]:
    """Load the output of :func:`serialize_arrays`. Pickle is disabled to prevent code execution."""
    return dict(np.load(io.BytesIO(data), allow_pickle=False))
