"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015).

A unit vector is rotated and assigned to the nearest signed axis, a vertex of the cross-polytope.
Each rotation is three rounds of random sign flips and a fast Hadamard transform. A table's bucket
id concatenates the vertices from several rotations, the last of which may use a subset of the axes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Shorter vectors are padded to this width, since so few rounds mix poorly in low dimensions.
_MIN_WIDTH = 64
_ROTATION_ROUNDS = 3
_TRIAL_QUERIES, _TRIAL_NEIGHBOURS = 64, 32
_TRIAL_COSINES = np.linspace(-0.2, 1, 61)
_STEPS_PER_DOUBLING = 4


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform per row. The width must be a power of two."""
    width = vectors.shape[1]
    for _ in range(width.bit_length() - 1):
        even, odd = vectors[:, 0::2], vectors[:, 1::2]
        vectors = np.concatenate([even + odd, even - odd], axis=1)
    return vectors * width**-0.5


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH tables for ``width``-dimensional vectors. The ``i``-th polytope has ``axes[i]`` axes."""

    width: int
    axes: tuple[int, ...]
    seed: int = 0

    @classmethod
    def sized_for(
        cls, dimensions: int, buckets: int, seed: int = 0
    ) -> CrossPolytopeLSH:
        """Create an LSH with one full polytope, plus any axes needed for ``buckets`` buckets."""
        width = max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())
        polytope_bits = width.bit_length()
        num_full, extra_bits = divmod(
            max(polytope_bits, (buckets - 1).bit_length()), polytope_bits
        )
        return cls(
            width,
            (width,) * num_full + ((1 << extra_bits - 1,) if extra_bits else ()),
            seed,
        )

    @property
    def buckets(self) -> int:
        return 1 << sum(dim.bit_length() for dim in self.axes)

    def rotated(self, vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """Return the vectors' rotated coordinates for each of the table's polytopes."""
        rng = np.random.default_rng([self.seed, table])
        projections = []
        for dim in self.axes:
            coords = vectors.astype(np.float32)
            for signs in rng.choice(
                np.float32([-1, 1]), (_ROTATION_ROUNDS, self.width)
            ):
                coords = hadamard_transform(coords * signs)
            projections.append(coords[:, :dim])
        return projections

    def home(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket that each vector hashes to."""
        bucket = np.zeros(len(vectors), np.int64)
        for scores in map(_vertex_dot_products, self.rotated(vectors, table)):
            bucket = bucket * scores.shape[1] + scores.argmax(axis=1)
        return bucket

    def probes(self, vectors: np.ndarray, table: int, num_probes: int) -> np.ndarray:
        """Return each vector's top ``num_probes`` buckets, starting with the one it hashes to."""
        return _top_buckets(self.rotated(vectors, table), num_probes)[0]

    def schedule(self, target_recall: float, max_probes: int) -> ProbeSchedule:
        """Estimate the probe counts needed to reach ``target_recall`` in a single table.

        Under a random rotation the count depends only on the neighbour's cosine similarity, not on
        the data, so it is estimated from synthetic pairs. At most ``max_probes`` probes are tried.
        """
        rng = np.random.default_rng(self.seed)
        max_probes = min(max_probes, self.buckets)
        shape = len(self.axes), _TRIAL_QUERIES, 1 + _TRIAL_NEIGHBOURS, self.width
        queries, noise = np.split(_l2_normalise(rng.normal(size=shape)), [1], axis=2)
        noise = _l2_normalise(
            noise - queries * (noise * queries).sum(axis=3, keepdims=True)
        )
        projections = [coords[:, 0, :dim] for coords, dim in zip(queries, self.axes)]
        top_scores = _top_buckets(projections, max_probes)[1]

        def estimate_probes(cosine: float) -> int:
            neighbours, scores = cosine * queries + np.sqrt(1 - cosine**2) * noise, 0
            for query, neighbour, dim in zip(projections, neighbours, self.axes):
                vertices = _vertex_dot_products(neighbour[..., :dim]).argmax(axis=2)
                scores = scores + np.take_along_axis(
                    _vertex_dot_products(query), vertices, axis=1
                )
            ranks = [
                np.searchsorted(-ranked, -score)
                for ranked, score in zip(top_scores, scores)
            ]
            return 1 + np.quantile(ranks, target_recall, method="higher")

        # Round up to a few distinct probe counts so that queries can be batched.
        steps = np.ceil(
            np.log2([estimate_probes(c) for c in _TRIAL_COSINES]) * _STEPS_PER_DOUBLING
        )
        counts = np.ceil(2 ** (steps / _STEPS_PER_DOUBLING)).astype(np.int64)
        counts[(counts > max_probes) | (target_recall >= 1)] = self.buckets
        return ProbeSchedule(np.append(self.buckets, counts))


@dataclass(frozen=True)
class ProbeSchedule:
    counts: np.ndarray

    def probes_for(self, cosines: np.ndarray) -> np.ndarray:
        """Return the probe count for each cosine threshold. Low thresholds probe all buckets."""
        return self.counts[np.searchsorted(_TRIAL_COSINES, cosines, side="right")]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _vertex_dot_products(coordinates: np.ndarray) -> np.ndarray:
    """Return the dot product with each cross-polytope vertex."""
    return np.concatenate([coordinates, -coordinates], axis=-1)


def _top_buckets(
    projections: list[np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` buckets by summed vertex dot product, along with those sums."""
    buckets = np.zeros((len(projections[0]), 1), np.int64)
    sums = np.zeros(buckets.shape, projections[0].dtype)
    for scores in map(_vertex_dot_products, projections):
        vertices = np.argsort(-scores, axis=1, kind="stable")
        # Prune: at least i * j - 1 buckets outrank the i-th best prefix with the j-th best vertex.
        min_ranks = np.outer(
            np.arange(sums.shape[1]) + 1, np.arange(vertices.shape[1]) + 1
        )
        prefix_idx, vertex_idx = np.nonzero(min_ranks <= k)
        candidates = (
            buckets[:, prefix_idx] * vertices.shape[1] + vertices[:, vertex_idx]
        )
        sums = (
            sums[:, prefix_idx]
            + np.take_along_axis(scores, vertices, axis=1)[:, vertex_idx]
        )
        top_k = np.argsort(-sums, axis=1, kind="stable")[:, :k]
        buckets, sums = (
            np.take_along_axis(values, top_k, axis=1) for values in (candidates, sums)
        )
    return buckets, sums
