"""Spatial partitioning of feature space into small regions, with IDs that preserve locality."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

import numpy as np

from featureworks.functions.matrices import iter_slices

N_AXES = 16

_POWER_ITERATIONS = 4
_SAMPLES_PER_REGION = 4
_VALUES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class PartitionTree:
    """A k-d tree that recursively splits samples at the median along orthonormal, approximately principal ``axes``.

    Nodes are numbered from 1. Node ``n`` routes a sample to node ``2n + 1`` if its coordinate on axis ``along[n]``
    exceeds ``cuts[n]``, and to node ``2n`` otherwise.
    """

    axes: np.ndarray
    along: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> Self:
        """Fit a tree that partitions a non-empty sample into regions with roughly equal row counts."""
        axes = _approximate_principal_axes(sample)
        n_nodes = 1 << max(len(sample) // _SAMPLES_PER_REGION, 1).bit_length() - 1
        split_axes = np.zeros(n_nodes, int)
        thresholds = np.zeros(n_nodes)
        coords_by_node = {1: project(sample, axes)}
        for node in range(1, n_nodes):
            if len(coords := coords_by_node.pop(node)):
                split_axes[node] = coords.var(axis=0).argmax()
                thresholds[node] = np.median(coords[:, split_axes[node]])
            is_right = coords[:, split_axes[node]] > thresholds[node]
            coords_by_node[2 * node], coords_by_node[2 * node + 1] = (
                coords[~is_right],
                coords[is_right],
            )
        return cls(axes, split_axes, thresholds)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        """Return the zero-based region ID of each row."""
        coords = project(features, self.axes)
        row_idx = np.arange(len(features))
        node = np.ones(len(features), int)
        for _ in range(len(self.cuts).bit_length() - 1):
            node = 2 * node + (coords[row_idx, self.along[node]] > self.cuts[node])
        return node - len(self.cuts)


def project(features: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project each row onto the axes in double precision."""
    return np.vstack(
        [
            features[batch] @ axes
            for batch in iter_slices(len(features), _VALUES_PER_BATCH // len(axes))
        ]
    )


def merge_axis_columns(axes: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return equivalent axes for rows with deduplicated columns, where ``columns`` maps each feature to its column."""
    return np.column_stack([np.bincount(columns, axis) for axis in axes.T])


def _approximate_principal_axes(sample: np.ndarray) -> np.ndarray:
    """Approximate the principal axes by randomized subspace iteration (Halko, Martinsson and Tropp, 2011)."""
    centred = sample - sample.mean(axis=0, dtype=float)
    axes = np.random.default_rng(0).normal(size=(sample.shape[1], N_AXES))
    for _ in range(_POWER_ITERATIONS):
        axes = np.linalg.qr(centred.T @ (centred @ axes)).Q
    coords = centred @ axes
    return axes @ np.linalg.eigh(coords.T @ coords).eigenvectors
