"""Exact nearest-centroid search for integer vectors, using partial distances in the Walsh-Hadamard domain.

The transform uses only addition and subtraction, and scales every squared distance by the vector dimension.
The sum of squared differences over any subset of coefficients is thus an exact lower bound on the scaled distance.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np

# Checkpoints at which the search prunes centroids, in eighths of the coefficient count.
_PRUNING_STOPS_IN_EIGHTHS = (1, 2, 4, 6, 7)


def transform(vectors: np.ndarray) -> np.ndarray:
    """Return each row's Walsh-Hadamard coefficients in sequency order.

    Applying the transform twice returns the original rows scaled by their dimension.
    """
    num_vectors, length = vectors.shape
    for level in range(length.bit_length() - 1):
        halves = vectors.reshape(num_vectors, length >> (level + 1), 2, 1 << level)
        vectors = np.stack(
            [halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]],
            axis=2,
        )
    return vectors.reshape(num_vectors, length)[:, _sequency_order(length)]


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and their squared distance in the original space.

    Both inputs must already be transformed. Ties go to the lowest centroid index.
    """
    length = vectors.shape[1]
    max_abs_diff = int(np.abs(vectors).max(initial=0)) + int(np.abs(centroids).max())
    if length * max_abs_diff**2 >= 2**62:
        vectors = vectors.astype(object)
        centroids = centroids.astype(object)
    distances = compute_pruned_distances(vectors, centroids)
    nearest = distances.argmin(axis=1)
    return nearest, (distances[np.arange(len(vectors)), nearest] // length).astype(
        np.int64
    )


def compute_pruned_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances between vectors and centroids, stopping early for centroids that can't be nearest.

    At each checkpoint, the full distance to the best centroid so far is an upper bound on the minimum. A centroid
    is pruned only when its partial distance strictly exceeds that bound, so all tied centroids are fully
    evaluated and the partial distances of pruned ones stay above the minimum.
    """
    length = vectors.shape[1]
    checkpoints = sorted(
        {max(length * eighths // 8, 1) for eighths in _PRUNING_STOPS_IN_EIGHTHS}
        | {length}
    )
    distances = _squared_norms(
        vectors[:, None, : checkpoints[0]] - centroids[:, : checkpoints[0]]
    )
    upper_bounds = _squared_norms(vectors - centroids[0])
    for start, end in pairwise(checkpoints):
        upper_bounds = np.minimum(
            upper_bounds, _squared_norms(vectors - centroids[distances.argmin(axis=1)])
        )
        rows, candidates = np.nonzero(distances <= upper_bounds[:, None])
        distances[rows, candidates] += _squared_norms(
            vectors[rows, start:end] - centroids[candidates, start:end]
        )
    return distances


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


@lru_cache
def _sequency_order(length: int) -> np.ndarray:
    """Return the row indices of the Hadamard matrix, sorted by number of sign changes."""
    signs = np.bitwise_count(np.arange(length)[:, None] & np.arange(length)) % 2
    return np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1))
