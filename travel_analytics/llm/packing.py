"""Numbers and texts in a form that takes little room in a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def planes(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32, all first bytes together and so on, which compress well."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def from_planes(data: pa.Buffer | bytes) -> np.ndarray:
    """The numbers that `planes` wrote."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def compressed(data: bytes) -> bytes:
    return pa.compress(data, codec="zstd", asbytes=True)


def decompressed(data: pa.Scalar, size: int) -> bytes:
    """The `size` bytes that `compressed` got."""
    return pa.decompress(data.as_buffer(), size, codec="zstd", asbytes=True)
