"""Partition a vector space into Voronoi cells by assigning each point to its nearest centroid.

The cell ID is the first digit of a hash string (Paulevé, Jégou and Amsaleg, 2010). Centroids are
fitted to the data, so clustered vectors have most of their neighbours in a few cells.
"""

from collections.abc import Iterator

import numpy as np

_KMEANS_ITERATIONS = 10
_POINTS_PER_BATCH = 1024


def fit_centroids(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit up to `num_clusters` k-means centroids to pre-shuffled points, dropping empty cells."""
    centroids = points[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        _, cells = np.unique(assign_cells(points, centroids), return_inverse=True)
        sums = np.column_stack(
            [np.bincount(cells, component) for component in points.T]
        )
        centroids = sums / np.bincount(cells)[:, None]
    return centroids


def assign_cells(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    return np.concatenate(
        [dists.argmin(axis=1) for dists in _iter_centroid_distances(points, centroids)]
    )


def find_nearest_cells(
    points: np.ndarray,
    centroids: np.ndarray,
    sizes: np.ndarray,
    min_cells: int,
    min_points: int,
) -> Iterator[np.ndarray]:
    """Yield each point's `min_cells` nearest cells, ordered by distance.

    More cells are included as needed until their `sizes` sum to at least `min_points`.
    """
    for dists in _iter_centroid_distances(points, centroids):
        for cells in np.argsort(dists, axis=1, kind="stable"):
            yield cells[
                : max(
                    min_cells, np.searchsorted(np.cumsum(sizes[cells]), min_points) + 1
                )
            ]


def _iter_centroid_distances(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of squared distances to the centroids, minus each point's squared norm."""
    squared_norms = np.square(centroids).sum(axis=1)
    for batch in np.split(
        points, range(_POINTS_PER_BATCH, len(points), _POINTS_PER_BATCH)
    ):
        yield squared_norms - 2 * batch @ centroids.T
