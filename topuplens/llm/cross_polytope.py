"""Multiprobe cross-polytope hashing (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash rotates a vector pseudorandomly and returns the nearest signed axis. A table combines
several hashes. Multiprobe adds the buckets of the next nearest axes, so fewer tables are needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_ROTATION_STEPS = 3
_MIN_WIDTH = 16
_TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Hash tables for vectors of up to ``width`` dimensions, where ``width`` is a power of two."""

    width: int
    hashes: int
    probes: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls, dimensions: int, min_buckets: float, angle: float, recall: float, seed: int
    ) -> CrossPolytopeLSH:
        """Build enough tables of at least ``min_buckets`` buckets to reach ``recall`` at ``angle``.

        The per-table collision probability is estimated from random vector pairs at that angle.
        """
        width = max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())
        n_hashes = max(1, math.ceil(math.log(max(min_buckets, 1), 2 * width)))
        single_table = cls(width, n_hashes, probes=2 * n_hashes, tables=1, seed=seed)

        anchors, orthogonal = np.random.default_rng(seed).normal(
            size=(2, _TRIAL_PAIRS, width)
        )
        anchors = normalize_rows(anchors)
        orthogonal = normalize_rows(
            orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
        )
        neighbors = anchors * math.cos(angle) + orthogonal * math.sin(angle)
        collisions = single_table.buckets(anchors) == single_table.buckets(
            neighbors
        ).transpose(0, 2, 1)
        collision_prob = np.clip(
            collisions.any(axis=(1, 2)).mean(), 1 / _TRIAL_PAIRS, 0.9
        )
        return replace(
            single_table, tables=math.ceil(math.log(1 - recall, 1 - collision_prob))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids by vector, table and probe. Tables use consecutive id ranges."""
        padded = np.zeros((self.width, len(vectors)))
        padded[: vectors.shape[1]] = vectors.T
        return np.stack(
            [self._probe(padded, table) for table in range(self.tables)], axis=1
        )

    def _probe(self, padded: np.ndarray, table: int) -> np.ndarray:
        """Return a table's probe buckets, ranked by their axes' squared gaps to the nearest."""
        n = padded.shape[1]
        buckets, costs = np.full((n, 1), table), np.zeros((n, 1))
        rng = np.random.default_rng([self.seed, table])
        for _ in range(self.hashes):
            rotated = padded
            for signs in rng.choice([-1.0, 1.0], (_ROTATION_STEPS, self.width, 1)):
                rotated = hadamard_transform(rotated * signs)
            axes = np.argsort(-np.abs(rotated.T), axis=1, kind="stable")[
                :, : self.probes
            ]
            projections = np.take_along_axis(rotated.T, axes, axis=1)
            vertices = 2 * axes + (projections < 0)
            squared_gaps = (np.abs(projections[:, :1]) - np.abs(projections)) ** 2

            buckets = (
                buckets[:, :, None] * 2 * self.width + vertices[:, None]
            ).reshape(n, -1)
            costs = (costs[:, :, None] + squared_gaps[:, None]).reshape(n, -1)
            best_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            buckets, costs = (
                np.take_along_axis(x, best_indices, axis=1) for x in (buckets, costs)
            )
        return buckets


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in ``O(width log width)``."""
    width, n = columns.shape
    for step in range(width.bit_length() - 1):
        low, high = columns.reshape(-1, 2, n << step).transpose(1, 0, 2)
        columns = np.stack([low + high, low - high], axis=1)
    return columns.reshape(width, n) / math.sqrt(width)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
