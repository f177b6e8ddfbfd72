"""k-means for bounded samples, on one machine."""

from __future__ import annotations

import numpy as np


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the centre closest to each point."""
    return np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)


def k_means(points: np.ndarray, k: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """At most ``k`` centres; fewer if there are fewer distinct points."""
    distinct = np.unique(points, axis=0)
    centres = np.random.default_rng(seed).permutation(distinct)[:k].astype(float)
    for _ in range(rounds if len(centres) else 0):
        own = nearest_centre(points, centres)
        size = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, points)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres
