"""Integer arrays as compressed bytes, for rows that carry many numbers at once."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(numbers: np.ndarray, ordered: bool = True) -> bytes:
    """Differences between neighbours (or the numbers, unless ordered), by bytes of equal weight, compressed."""
    steps = np.diff(numbers, prepend=numbers.dtype.type(0)) if ordered else numbers
    weights = steps.view(np.uint8).reshape(len(steps), numbers.dtype.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(weights).tobytes())


def unpack(data: bytes, kind: np.dtype | type | str, ordered: bool = True) -> np.ndarray:
    """The array that ``pack`` was given; ``kind`` is its type."""
    kind = np.dtype(kind)
    weights = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(kind.itemsize, -1)
    steps = np.ascontiguousarray(weights.T).view(kind).ravel()
    return np.cumsum(steps, dtype=kind) if ordered else steps
