"""Multiprobe cross-polytope LSH for cosine similarity (Andoni et al., 2015).

Each vector is randomly rotated and hashed to the nearest signed axis. The rotation is three rounds of sign
flips and fast Hadamard transforms, so it runs in ``O(d log d)`` and needs no rotation matrix.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from staygrid.llm.arrays import mix64

NUM_AXES = 64
SKETCH_WORDS = 2

_VECTORS_PER_BUCKET = 8
_SIMULATED_PAIRS = 2_000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    dim, count = columns.shape
    stride = 1
    while stride < dim:
        halves = columns.reshape(dim // (2 * stride), 2, stride * count)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
        stride *= 2
    return columns.reshape(dim, count) * dim**-0.5


def _rotate(unit_vectors: np.ndarray, *seed: int) -> np.ndarray:
    """Apply a seeded random rotation to each row and return its first ``NUM_AXES`` coordinates."""
    count, dim = unit_vectors.shape
    columns = np.zeros((max(NUM_AXES, 1 << (dim - 1).bit_length()), count), np.float32)
    columns[:dim] = unit_vectors.T
    for signs in np.random.default_rng(seed).choice(
        np.float32([-1, 1]), (3, len(columns), 1)
    ):
        columns = hadamard_transform(columns * signs)
    return np.ascontiguousarray(columns[:NUM_AXES].T)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multi-table LSH in which each bucket key combines the signed axes from several rotations."""

    tables: int
    rotations: int
    probes: int
    seed: int = 0

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys per vector and table: the home bucket, then those most likely to contain neighbors."""
        return np.stack(
            [self._probe(unit_vectors, table) for table in range(self.tables)], axis=1
        )

    def _probe(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        count, dim = unit_vectors.shape
        buckets = np.full((count, 1), table << 32 | dim, np.int64)
        costs = np.zeros((count, 1), np.float32)
        for rotation in range(self.rotations):
            coordinates = _rotate(unit_vectors, self.seed, 1 + table, rotation)
            axes = np.argsort(-np.abs(coordinates), axis=1, kind="stable")[
                :, : self.probes
            ]
            values = np.take_along_axis(coordinates, axes, axis=1)
            axis_costs = (np.abs(values[:, :1]) - np.abs(values)) ** 2
            costs = (costs[:, :, None] + axis_costs[:, None]).reshape(count, -1)
            buckets = (
                mix64(buckets)[:, :, None] + (2 * axes + (values < 0))[:, None]
            ).reshape(count, -1)
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            buckets = np.take_along_axis(buckets, best_probes, 1)
            costs = np.take_along_axis(costs, best_probes, 1)
        return buckets

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Pack the signs of rotated coordinates into 64-bit words. Similar vectors have a small Hamming distance."""
        signs = np.hstack(
            [
                _rotate(unit_vectors, self.seed, 0, word) < 0
                for word in range(SKETCH_WORDS)
            ]
        )
        return np.packbits(signs, axis=1).view(np.int64)


def max_hamming_distance(cosine: float) -> int:
    """Return the sketch Hamming distance cutoff for a cosine similarity, with a margin of five standard deviations."""
    bits = 64 * SKETCH_WORDS
    flip_prob = math.acos(cosine) / math.pi
    return (
        math.ceil(bits * flip_prob + 5 * math.sqrt(bits * flip_prob * (1 - flip_prob)))
        + 1
    )


def plan_lsh(
    num_vectors: int, cosine: float, recall: float, seed: int = 0
) -> CrossPolytopeLSH:
    """Choose enough rotations to keep buckets small and enough tables to reach ``recall`` at this cosine similarity.

    A pair's per-table collision probability depends only on its angle, so it is estimated from simulated pairs.
    Recall is higher for more similar pairs.
    """
    rotations = max(
        2, math.ceil(math.log(max(num_vectors, 1) / _VECTORS_PER_BUCKET, 2 * NUM_AXES))
    )
    lsh = CrossPolytopeLSH(
        tables=1, rotations=rotations, probes=2 * rotations, seed=seed
    )

    anchors, noise = map(
        unit_rows,
        np.random.default_rng(seed).normal(size=(2, _SIMULATED_PAIRS, 4 * NUM_AXES)),
    )
    orthogonal = unit_rows(
        noise - anchors * (anchors * noise).sum(axis=1, keepdims=True)
    )
    left_keys = lsh.buckets(anchors)
    right_keys = lsh.buckets(cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal)
    collisions = (
        ((left_keys[:, :, :1] == right_keys) | (right_keys[:, :, :1] == left_keys))
        .any(axis=2)
        .sum()
    )
    collision_prob = (collisions + 1) / (_SIMULATED_PAIRS + 2)
    return replace(lsh, tables=math.ceil(math.log(1 - recall, 1 - collision_prob)))
