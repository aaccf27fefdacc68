"""Exact k-nearest-neighbour search for matrices that fit in the memory of a single task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from featureworks.functions.matrices import (
    iter_slices,
    squared_distances,
    squared_norms,
)
from featureworks.functions.regions import merge_axis_columns, project

_VALUES_PER_BATCH = 1 << 20
_VALUES_PER_RERANK_BATCH = 1 << 16
# Sized so that a tile of approximate distances fits in the CPU cache.
_QUERIES_PER_TILE = 256
_TILE_ROWS = 1024


class Matches(NamedTuple):
    """Pairs of query and neighbour row indices, with their squared distances."""

    query: np.ndarray = np.zeros(0, int)
    neighbour: np.ndarray = np.zeros(0, int)
    squared: np.ndarray = np.zeros(0)


def find_nearest_centroids(
    features: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the ``count`` nearest centroids for each row, ordered by distance."""
    batches = iter_slices(len(features), _VALUES_PER_BATCH // len(centroids))
    return np.vstack(
        [
            squared_distances(features[batch], centroids).argsort(axis=1)[:, :count]
            for batch in batches
        ]
    )


def find_duplicate_columns(matrices: Iterable[np.ndarray], width: int) -> np.ndarray:
    """Map each column to the index of the first column that is identical to it across all the matrices."""
    first_indices = np.zeros(width, int)
    for matrix in matrices:
        for batch in iter_slices(len(matrix), _VALUES_PER_BATCH // width):
            if not np.array_equal(
                matrix[batch], matrix[batch].take(first_indices, axis=1)
            ):
                seen, column_keys = {}, zip(
                    first_indices.tolist(), map(np.ndarray.tobytes, matrix[batch].T)
                )
                first_indices = np.array(
                    [seen.setdefault(key, idx) for idx, key in enumerate(column_keys)]
                )
    return first_indices


class KnnSearcher:
    """Incremental k-NN search over successive training matrices. With ``folds``, a query's own fold is excluded.

    A fast matrix product gives approximate distances with a known error bound. Candidates within that bound are
    reranked in double precision, so the result is exact and independent of how the training rows are batched.

    Training matrices may have their columns deduplicated. ``columns`` then maps each feature to its training column.

    The distance after projection onto a few orthonormal ``axes`` is a lower bound on the full distance. If axes are
    given, a query skips tiles whose rows are all ruled out by this bound, which works best when similar training
    rows are adjacent.
    """

    def __init__(
        self,
        queries: np.ndarray,
        k: int,
        folds: np.ndarray | None = None,
        columns: np.ndarray | None = None,
        axes: np.ndarray | None = None,
    ) -> None:
        self._queries = queries
        self._k = k
        self._folds = folds
        self._columns = np.arange(queries.shape[1]) if columns is None else columns
        self._largest = max(queries.max(), -queries.min())
        self._norms = np.einsum("ij,ij->i", queries, queries, dtype=float)
        self._smallest = np.full((len(queries), k), np.inf)
        self._factors = {}
        self._screen = (
            None
            if axes is None
            else _QueryPruner(queries, self._norms, axes, self._columns)
        )

    def search(self, training: np.ndarray, folds: np.ndarray | None = None) -> Matches:
        """Return each query's ``k`` nearest rows (ties by index), pruning those outside the top ``k`` seen so far."""
        row_indices = _limit_duplicate_rows(
            training, np.zeros(len(training)) if folds is None else folds, self._k
        )
        training = training[row_indices]

        max_abs = max(self._largest, training.max(), -training.min())
        dtype = np.float32 if 1e-10 < max_abs < 1e15 else np.float64
        query_factors, train_factors = self._operands(
            training.astype(dtype, copy=False)
        )
        queries = self._queries.astype(dtype, copy=False)
        partial_matches = [Matches()]
        for tile_slice in iter_slices(len(train_factors), _TILE_ROWS):
            active_idx = self._hopeful(training[tile_slice], dtype)
            tile_folds = None if folds is None else folds[row_indices[tile_slice]]
            # With near-duplicate samples every pair is a candidate, so batch the queries to bound memory use.
            for batch in iter_slices(len(active_idx), _QUERIES_PER_TILE):
                query_idx, neighbour_idx = self._candidates(
                    queries,
                    query_factors,
                    active_idx[batch],
                    train_factors[tile_slice],
                    tile_folds,
                )
                if len(query_idx):
                    top_k = _rerank_candidates(
                        queries,
                        training[tile_slice],
                        self._columns,
                        query_idx,
                        neighbour_idx,
                        self._k,
                    )
                    self._remember(top_k)
                    partial_matches.append(
                        (
                            top_k.query,
                            row_indices[tile_slice][top_k.neighbour],
                            top_k.squared,
                        )
                    )
        return _top_k_matches(
            Matches(*map(np.concatenate, zip(*partial_matches))), self._k
        )

    def _hopeful(self, tile: np.ndarray, kind: type) -> np.ndarray:
        """Return the indices of queries that may have a row in the tile within their current ``k``-th distance."""
        return (
            self._screen.within(self._smallest[:, -1], tile, kind)
            if self._screen
            else np.arange(len(self._queries))
        )

    def _candidates(
        self,
        queries: np.ndarray,
        query_factors: np.ndarray,
        active_idx: np.ndarray,
        train_factors: np.ndarray,
        folds: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and training row indices of the candidate pairs that need an exact distance."""
        # The squared distance minus the query's squared norm, which does not affect the ranking.
        approx_dists = query_factors[active_idx] @ train_factors.T
        thresholds = self._limits(active_idx, train_factors.dtype)
        has_candidate = approx_dists.min(axis=1) <= thresholds
        approx_dists = approx_dists[has_candidate]
        remaining_idx = active_idx[has_candidate]
        if folds is not None:
            np.copyto(
                approx_dists, np.inf, where=self._folds[remaining_idx, None] == folds
            )
        query_idx, neighbour_idx = _select_candidates(
            queries[remaining_idx], approx_dists, thresholds[has_candidate], self._k
        )
        return remaining_idx[query_idx], neighbour_idx

    def _operands(self, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build both operands of the matrix product. Their last columns add the training rows' squared norms."""
        dtype = training.dtype
        if dtype not in self._factors:
            query_factors = np.zeros((len(self._queries), training.shape[1] + 1), dtype)
            for factor, query in zip(query_factors, self._queries):
                factor[:-1] = -2 * np.bincount(self._columns, query)
            query_factors[:, -1] = 1
            self._factors[dtype] = query_factors
        norms = np.square(training) @ np.bincount(self._columns).astype(dtype)
        return self._factors[dtype], np.column_stack([training, norms])

    def _limits(self, query_idx: np.ndarray, kind: np.dtype) -> np.ndarray:
        """Return an upper bound on the approximate distance of any row within each query's current ``k``-th distance."""
        finfo = np.finfo(kind)
        kth_dists = self._smallest[query_idx, -1]
        norms = self._norms[query_idx]
        error_bound = (
            (self._queries.shape[1] + 4) * finfo.eps * (5 * norms + 4 * kth_dists)
        )
        return np.minimum(
            kth_dists - norms + error_bound + finfo.tiny / finfo.eps, finfo.max
        ).astype(kind)

    def _remember(self, matches: Matches) -> None:
        query_idx, starts, inverse = np.unique(
            matches.query, return_index=True, return_inverse=True
        )
        new_dists = np.full((len(query_idx), self._k), np.inf)
        new_dists[inverse, np.arange(len(inverse)) - starts[inverse]] = matches.squared
        self._smallest[query_idx] = np.sort(
            np.hstack([self._smallest[query_idx], new_dists])
        )[:, : self._k]


class _QueryPruner:
    """Prunes queries by projected distance, first to a tile's bounding box and then to its individual rows."""

    def __init__(
        self,
        queries: np.ndarray,
        norms: np.ndarray,
        axes: np.ndarray,
        columns: np.ndarray,
    ) -> None:
        self._places = project(queries, axes)
        self._norms = norms
        self._axes = merge_axis_columns(axes, columns)
        self._width = len(axes)

    def within(
        self, squared_radii: np.ndarray, tile: np.ndarray, kind: type
    ) -> np.ndarray:
        """Return the indices of unpruned queries. Rounding never prunes a query with a row within its radius."""
        finfo = np.finfo(kind)
        tile_coords = project(tile, self._axes)
        tolerance = (tile_coords.shape[1] + 4) * (
            finfo.eps + self._width * np.finfo(float).eps
        )
        thresholds = (
            squared_radii
            + 8 * tolerance * (self._norms + squared_radii)
            + finfo.tiny / finfo.eps
        )
        box_offsets = self._places.clip(
            tile_coords.min(axis=0), tile_coords.max(axis=0)
        )
        box_offsets -= self._places
        remaining_idx = np.flatnonzero(squared_norms(box_offsets) <= thresholds)

        query_coords = self._places[remaining_idx]
        min_dists = np.empty(len(remaining_idx))
        query_factors = np.column_stack(
            [query_coords, np.ones(len(remaining_idx))]
        ).astype(kind)
        tile_factors = np.column_stack(
            [-2 * tile_coords, squared_norms(tile_coords)]
        ).astype(kind)
        for batch in iter_slices(len(remaining_idx), _QUERIES_PER_TILE):
            min_dists[batch] = (query_factors[batch] @ tile_factors.T).min(axis=1)
        return remaining_idx[
            min_dists + squared_norms(query_coords) <= thresholds[remaining_idx]
        ]


def _limit_duplicate_rows(
    training: np.ndarray, folds: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the first ``k`` copies of each vector per fold, as later copies cannot be neighbours."""
    _, hash_idx, counts = np.unique(
        [hash(row.tobytes()) for row in training],
        return_inverse=True,
        return_counts=True,
    )
    seen, keep_mask = Counter(), counts[hash_idx] <= k
    for idx in np.flatnonzero(~keep_mask).tolist():
        key = training[idx].tobytes(), folds[idx]
        seen[key] += 1
        keep_mask[idx] = seen[key] <= k
    return np.flatnonzero(keep_mask)


def _select_candidates(
    queries: np.ndarray, approx_dists: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select pairs within both ``thresholds`` and the worst-case error of their query's ``k``-th approximate distance."""
    is_candidate = approx_dists <= thresholds[:, None]
    finfo = np.finfo(approx_dists.dtype)
    if len(over_k_idx := np.flatnonzero(is_candidate.sum(axis=1, dtype=np.int32) > k)):
        approx_dists = approx_dists[over_k_idx]
        kth_dists = (
            np.partition(approx_dists, k - 1, axis=1)[:, k - 1]
            if k > 1
            else approx_dists.min(axis=1)
        )
        error_bound = (
            2
            * (queries.shape[1] + 4)
            * finfo.eps
            * (5 * squared_norms(queries[over_k_idx]) + 2 * np.abs(kth_dists))
        )
        is_candidate[over_k_idx] &= (
            approx_dists <= (kth_dists + error_bound + finfo.tiny / finfo.eps)[:, None]
        )
    return np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])


def _rerank_candidates(
    queries: np.ndarray,
    training: np.ndarray,
    columns: np.ndarray,
    query_idx: np.ndarray,
    neighbour_idx: np.ndarray,
    k: int,
) -> Matches:
    """Compute exact distances for the candidate pairs and return the top ``k`` per query."""
    squared_dists = np.empty(len(query_idx))
    for batch in iter_slices(
        len(query_idx), _VALUES_PER_RERANK_BATCH // queries.shape[1]
    ):
        diffs = queries[query_idx[batch]].astype(float)
        neighbours = training[neighbour_idx[batch]]
        diffs -= (
            neighbours
            if neighbours.shape == diffs.shape
            else neighbours.take(columns, axis=1, mode="wrap")
        )
        squared_dists[batch] = np.square(diffs, out=diffs).sum(axis=1)
    return _top_k_matches(Matches(query_idx, neighbour_idx, squared_dists), k)


def _top_k_matches(matches: Matches, k: int) -> Matches:
    """Return the ``k`` nearest matches for each query, ordered by query."""
    order = np.lexsort((matches.neighbour, matches.squared, matches.query))
    query_idx = matches.query[order]
    top_k_idx = order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    return Matches(*(column[top_k_idx] for column in matches))
