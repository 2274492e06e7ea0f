"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015).

Each vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then
hashed to the nearest signed axis. A table's bucket key combines the axes from several rotations. A
vector is indexed in its best (home) bucket and also probes the next-closest buckets.
"""

from dataclasses import dataclass, replace
from itertools import count
from math import ceil, log2

import numpy as np

from parkpulse.llm.batches import splitmix64

TRIAL_PAIRS = 2000
MIN_WIDTH = 32


@dataclass(frozen=True)
class CrossPolytopeHash:
    """An LSH family with ``2 ** bits`` buckets per table, for vector sizes up to ``dimensions``."""

    dimensions: int
    bits: int
    probes: int
    tables: int = 1
    seed: int = 0

    @classmethod
    def calibrated(
        cls,
        dimensions: int,
        min_buckets: float,
        probes: int,
        cosine: float,
        recall: float,
    ) -> "CrossPolytopeHash":
        """Build a family with the fewest tables to reach ``recall`` on random pairs at ``cosine``."""
        bits = ceil(log2(max(min_buckets, probes, 2)))
        lsh = cls(max(dimensions, 2), bits, probes)
        left, orthogonal = np.random.default_rng(0).normal(
            size=(2, TRIAL_PAIRS, lsh.dimensions)
        )
        left = normalize_rows(left)
        orthogonal = normalize_rows(
            orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
        )
        right = cosine * left + np.sqrt(1 - cosine**2) * orthogonal
        collided = np.zeros(TRIAL_PAIRS, bool)
        for table_idx in count():
            home_buckets = lsh.buckets(right, table_idx)[:, :1]
            collided |= (lsh.buckets(left, table_idx) == home_buckets).any(axis=1)
            if collided.mean() >= recall:
                return replace(lsh, tables=table_idx + 1)

    def buckets(self, vectors: np.ndarray, table_idx: int) -> np.ndarray:
        """Return the buckets each row probes in one hash table, best first.

        Vectors with different dimensions never share a bucket.
        """
        n_rows, n_dims = vectors.shape
        width = max(MIN_WIDTH, 1 << (n_dims - 1).bit_length())
        padded = np.zeros((width, n_rows), np.float32)
        padded[:n_dims] = vectors.T
        rng = np.random.default_rng([self.seed, table_idx])
        keys = splitmix64(np.full((n_rows, 1), table_idx << 32 | n_dims, np.uint64))
        costs = np.zeros((n_rows, 1), np.float32)
        for bits_left in range(self.bits, 0, -width.bit_length()):
            # The last polytope uses only as many axes as the remaining bits can encode.
            rotated = _apply_random_rotation(padded, rng)[: 1 << (bits_left - 1)].T
            scores = np.hstack([rotated, -rotated])
            vertices = np.argsort(-scores, axis=1, kind="stable")[:, : self.probes]
            top_scores = np.take_along_axis(scores, vertices, axis=1)
            costs = (
                costs[:, :, None] + (top_scores[:, None, :1] - top_scores[:, None]) ** 2
            ).reshape(n_rows, -1)
            keys = splitmix64(
                keys[:, :, None] + vertices[:, None].view(np.uint64)
            ).reshape(n_rows, -1)
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            costs, keys = (
                np.take_along_axis(arr, best_probes, axis=1) for arr in (costs, keys)
            )
        return keys.view(np.int64)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, prescaling to avoid overflow and underflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    width, n_vectors = columns.shape
    for level in range(width.bit_length() - 1):
        pairs = columns.reshape(-1, 2, 1 << level, n_vectors)
        columns = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
    return columns.reshape(width, n_vectors) * width**-0.5


def _apply_random_rotation(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    for _ in range(3):
        columns = hadamard_transform(
            columns * rng.choice(np.float32([-1, 1]), (len(columns), 1))
        )
    return columns
