"""The inverted multi-index of Babenko and Lempitsky (2012), for unit vectors.

Each half of a vector has its own codebook, and a cell is a pair of codes. A vector's squared
distance to a cell is the sum of the squared distances of its halves, so cells can be traversed in
order of distance without scoring them all.
"""

from typing import NamedTuple

import numpy as np

KMEANS_ITERATIONS = 15


class MultiIndex(NamedTuple):
    """Two codebooks with the same number of codewords. Vectors are truncated or padded to the index dimension."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_codewords: int) -> "MultiIndex":
        """Run k-means on each half of the sample vectors. The rows must be in random order."""
        return cls(
            *(
                _fit_kmeans(half, min(num_codewords, len(sample)))
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell that each vector is assigned to."""
        return self.nearest_cells(vectors, 1)[:, 0]

    def nearest_cells(self, vectors: np.ndarray, num_cells: int) -> np.ndarray:
        """Return each vector's ``num_cells`` nearest cells using a vectorized multi-sequence algorithm.

        With both codebooks sorted by distance, the next cell is the first unvisited cell in some row of the grid.
        """
        num_codewords = len(self.front)
        vector_idx = np.arange(len(vectors))
        sorted_codes, sorted_distances = [], []
        for distances in self._distances(vectors):
            sorted_codes.append(
                np.argsort(distances, axis=1, kind="stable")[:, :num_cells]
            )
            sorted_distances.append(
                np.take_along_axis(distances, sorted_codes[-1], axis=1)
            )
        front_distances = sorted_distances[0]
        back_distances = np.pad(
            sorted_distances[1], ((0, 0), (0, 1)), constant_values=np.inf
        )

        frontier = front_distances + back_distances[:, :1]
        next_columns = np.zeros(front_distances.shape, np.int64)
        cells = np.empty((len(vectors), min(num_cells, num_codewords**2)), np.int32)
        for step in range(cells.shape[1]):
            rows = frontier[:, : step + 1].argmin(axis=1)
            columns = next_columns[vector_idx, rows]
            cells[:, step] = (
                sorted_codes[0][vector_idx, rows] * num_codewords
                + sorted_codes[1][vector_idx, columns]
            )
            next_columns[vector_idx, rows] = columns + 1
            frontier[vector_idx, rows] = (
                front_distances[vector_idx, rows]
                + back_distances[vector_idx, columns + 1]
            )
        return cells

    def visits_to_reach(self, vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the number of probes ``vector`` needs to reach each of ``cells``."""
        front_distances, back_distances = (
            distances[0] for distances in self._distances(vector[None])
        )
        rows, columns = np.divmod(cells, len(self.front))
        max_back_distances = (front_distances[rows] + back_distances[columns])[
            :, None
        ] - front_distances
        return np.searchsorted(np.sort(back_distances), max_back_distances + 1e-12).sum(
            axis=1
        )

    def _distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = self.front.shape[1]
        resized = pad_or_truncate(vectors, middle + self.back.shape[1])
        return _relative_distances(
            resized[:, :middle], self.front
        ), _relative_distances(resized[:, middle:], self.back)


def pad_or_truncate(vectors: np.ndarray, dimension: int) -> np.ndarray:
    """Truncate or zero-pad each row to ``dimension`` elements."""
    return np.pad(
        vectors[:, :dimension], ((0, 0), (0, max(dimension - vectors.shape[1], 0)))
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, scaling first to avoid overflow and underflow when squaring."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm as it does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    for _ in range(KMEANS_ITERATIONS):
        assignments = _relative_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=num_clusters)
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
