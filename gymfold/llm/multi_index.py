"""The inverted multi-index of Babenko and Lempitsky (CVPR 2012).

Each half of a vector has its own codebook. Two codebooks of ``k`` centroids partition the space
into ``k * k`` cells, but a vector's distances to all cells derive from only ``2 * k`` distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 10
_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> MultiIndex:
        return cls(
            *(
                _fit_k_means(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def traverse(
        self, vectors: np.ndarray, slack: float = np.inf
    ) -> Iterator[np.ndarray]:
        """Yield one cell per vector at each step, in order of increasing distance.

        This is the multi-sequence algorithm, vectorised over all inputs. With both codebooks sorted
        by distance, the next cell is always the first unvisited one in some row of the grid. Once a
        cell's ``excess`` is above ``slack``, traversal stops for that vector and yields -1.
        """
        halves = np.array_split(vectors, 2, axis=1)
        row_dists, column_dists = map(
            _relative_squared_distances, halves, (self.first, self.second)
        )
        row_order = row_dists.argsort(axis=1)
        column_order = column_dists.argsort(axis=1)
        row_dists = np.sort(row_dists, axis=1)
        column_dists = np.pad(
            np.sort(column_dists, axis=1), [(0, 0), (0, 1)], constant_values=np.inf
        )
        frontier = row_dists + column_dists[:, :1]
        visited_counts = np.zeros(row_dists.shape, np.int64)
        vector_idx = np.arange(len(vectors))
        max_dist = frontier[:, 0] + slack
        for step in range(len(self.first) * len(self.second)):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = visited_counts[vector_idx, row]
            if not (in_range := frontier[vector_idx, row] <= max_dist).any():
                return
            yield np.where(
                in_range,
                row_order[vector_idx, row] * len(self.second)
                + column_order[vector_idx, column],
                -1,
            )
            visited_counts[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row] + column_dists[vector_idx, column + 1]
            )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return next(self.traverse(vectors))

    def excess(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return each vector's squared distance to the given cell minus that to its own cell."""

        def squared_distance(cell: np.ndarray) -> np.ndarray:
            row, column = np.divmod(cell, len(self.second))
            return (
                (vectors - np.hstack([self.first[row], self.second[column]])) ** 2
            ).sum(axis=1)

        return squared_distance(cells) - squared_distance(self.cells(vectors))

    def exact_slack(self, radius: float) -> float:
        """Return a slack large enough to visit the cells of all neighbours within ``radius``.

        A neighbour's excess for its own cell is zero. The excess is linear in the vector, with a
        slope of twice the distance between the two centroids.
        """
        squared_radii = (
            ((c - c.mean(axis=0)) ** 2).sum(axis=1).max()
            for c in (self.first, self.second)
        )
        return 4 * radius * np.sqrt(sum(squared_radii))

    def regions(self, cells: np.ndarray, size: int) -> np.ndarray:
        """Group cells that share a first-half centroid into regions of up to ``size`` cells."""
        return np.where(cells < 0, -1, cells - cells % len(self.second) % size)


def _relative_squared_distances(
    vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances minus each vector's squared norm, which doesn't affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T


def _fit_k_means(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = np.random.default_rng(0).permutation(sample)[:num_centroids]
    blocks = np.array_split(sample, -(-len(sample) // _BLOCK_ROWS))
    for _ in range(_LLOYD_STEPS):
        labels = np.concatenate(
            [
                _relative_squared_distances(block, centroids).argmin(axis=1)
                for block in blocks
            ]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, sample)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
