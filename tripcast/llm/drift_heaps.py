"""Exact k-means that rescans only vectors whose lead over the second centroid may be used up.

A vector's lead is its distance to the second nearest centroid less that to its own. Per
cluster, leads stand in a heap. When centroids move, a lead shrinks by at most the move of
the vector's own centroid plus the largest move of the others; the sum of these over all
rounds is the cluster's drift. A lead enters the heap with the drift of that time added,
so the heap never has to be changed: what is below today's drift is popped and rescanned.
"""

from __future__ import annotations

import heapq

import numpy as np

# leads are rounded numbers; one this close to the drift counts as used up
SLACK = 1e-6


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances (vectors x centroids) of whole numbers."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    if 4.0 * float(largest) ** 2 * vectors.shape[1] < 2**53:
        # all intermediate results are whole numbers that doubles hold exactly
        v, c = vectors.astype(float), centroids.astype(float)
        return ((v * v).sum(axis=1)[:, None] - 2 * v @ c.T + (c * c).sum(axis=1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def leads(squared: np.ndarray, nearest: np.ndarray) -> np.ndarray:
    """How much farther each vector's second nearest centroid is than its nearest."""
    far = np.sqrt(squared.astype(float))
    own = far[np.arange(len(far)), nearest]
    far[np.arange(len(far)), nearest] = np.inf
    return far.min(axis=1) - own


def reassign(vectors: np.ndarray, cluster: np.ndarray, heaps: list[list[tuple[float, int]]], centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
    """Rescan the vectors whose lead is used up; returns their rows.

    ``cluster`` and ``heaps`` (one of (lead plus drift, row) per cluster) are brought up to date.
    """
    due = []
    for heap, moved in zip(heaps, drift):
        limit = moved + SLACK * (1 + moved)
        while heap and heap[0][0] <= limit:
            due.append(heapq.heappop(heap)[1])
    rows = np.array(sorted(due), np.int64)
    if len(rows):
        squared = distances(vectors[rows], centroids)
        cluster[rows] = squared.argmin(axis=1)
        for row, own, lead in zip(rows.tolist(), cluster[rows].tolist(), leads(squared, cluster[rows]).tolist()):
            heapq.heappush(heaps[own], (lead + drift[own], row))
    return rows
