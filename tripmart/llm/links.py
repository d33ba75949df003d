"""Links found inside one task, reduced to as few as connectivity needs."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels (smallest index reachable) after also linking ``a`` with ``b``."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        before = labels.copy()
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while True:
            jumped = labels[labels]
            if np.array_equal(jumped, labels):
                break
            labels = jumped
        if np.array_equal(before, labels):
            break
    return labels


def components(size: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Component labels of ``size`` items linked by batches of index pairs."""
    labels = np.arange(size)
    for a, b in pairs:
        labels = join_labels(labels, a, b)
    return labels
