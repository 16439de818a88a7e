"""Spherical k-means clustering that partitions the unit sphere into cells."""

import numpy as np
import pyarrow as pa

ROUNDING_TOLERANCE = 1e-9

_ROWS_PER_BATCH = 1024


def to_unit_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalised rows."""
    return normalise_rows(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero rows. Dividing by the largest component first avoids overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_centroids(
    points: np.ndarray, max_centroids: int, threshold: float, iterations: int
) -> np.ndarray:
    """Fit up to ``max_centroids`` unit centroids whose pairwise cosine similarity is below ``threshold``.

    Centroids are initialised from the first points, so ``points`` must be in random order. Each iteration moves a
    centroid to the mean direction of its assigned points. Near-duplicate centroids would only split a single cluster,
    so only the first is kept.
    """
    centroids = _deduplicate_centroids(points[:max_centroids], threshold)
    for _ in range(iterations):
        labels = np.concatenate(
            [(batch @ centroids.T).argmax(axis=1) for batch in _split_batches(points)]
        )
        sums = np.stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T], axis=1
        )
        non_empty = sums.any(axis=1)
        centroids[non_empty] = normalise_rows(sums[non_empty])
        centroids = _deduplicate_centroids(centroids, threshold)
    return centroids


def assign_cells(
    points: np.ndarray, centroids: np.ndarray, margin: float, n_probes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each point to up to ``n_probes`` of its nearest cells.

    A cell qualifies if its boundary with the nearest cell, the hyperplane bisecting their centroids, is within
    ``margin`` of the point. Return the point index, cell index and centroid cosine similarity of each assignment.
    """
    max_gaps = (
        margin * np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))
        + ROUNDING_TOLERANCE
    )
    n_probes = min(n_probes, len(centroids))
    assignments = []
    for batch_index, batch in enumerate(_split_batches(points)):
        cosines = batch @ centroids.T
        within_margin = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= max_gaps[cosines.argmax(axis=1)]
        )
        rows, cells = np.nonzero(
            within_margin
            & (cosines >= np.partition(cosines, -n_probes, axis=1)[:, -n_probes, None])
        )
        assignments.append(
            (rows + batch_index * _ROWS_PER_BATCH, cells, cosines[rows, cells])
        )
    return tuple(map(np.concatenate, zip(*assignments)))


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    return centroids[~np.tril(centroids @ centroids.T >= threshold, -1).any(axis=1)]


def _split_batches(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))
