"""Arrow <-> NumPy conversion of vector columns inside Python tasks.

A column of equal-length vectors arrives as an Arrow list array; its values
buffer is reshaped into an ``n x dim`` matrix without a Python object per
row, and matrices go back the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def matrix(column: pa.ChunkedArray | pa.Array, dtype=np.float64) -> np.ndarray:
    """``n x dim`` matrix of a list column whose rows all have the same length."""
    arr = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    n = len(arr)
    if n == 0:
        return np.zeros((0, 0), dtype=dtype)
    if arr.null_count:
        raise ValueError("vector column has NULL rows")
    offsets = arr.offsets.to_numpy()
    lengths = np.diff(offsets)
    if lengths.min() != lengths.max():
        raise ValueError("vectors of different lengths in one block")
    values = arr.values.slice(offsets[0], offsets[-1] - offsets[0])
    return values.to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(n, int(lengths[0]))


def list_column(m: np.ndarray, value_type: pa.DataType = pa.float64()) -> pa.Array:
    """A list array with one row per matrix row."""
    n, dim = m.shape if m.ndim == 2 else (0, 0)
    flat = pa.array(np.ascontiguousarray(m, dtype=value_type.to_pandas_dtype()).ravel(), type=value_type)
    offsets = pa.array(np.arange(0, (n + 1) * dim, dim, dtype=np.int32) if n else np.zeros(1, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, flat)
