"""Per-task logic for the Jaccard join: filter candidate group pairs from two tiles, then verify their members."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from featureworks.llm import arrays

LINKS_SCHEMA = "doc_id bigint, root bigint, n_links bigint"

_MAX_MATRIX_CELLS = 1 << 21


def is_similar(overlap, total_size, threshold: Fraction):
    """Check the Jaccard threshold, given two sets' intersection size and summed sizes as columns or arrays."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def join_tile_pair(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Join two tiles, returning each matched member's match count and the minimum ID in its local component.

    Matching pairs are aggregated within the task, so the result has at most one row per tile member.
    """
    anchor, left_tile, right_tile = (
        members[name][0].as_py() for name in ("anchor", "low", "high")
    )
    doc_ids, n_copies, sizes, tiles = (
        members[name].to_numpy() for name in ("doc_id", "copies", "size", "tile")
    )
    shingle_sets = arrays.from_list_array(members["shared"])
    left = np.flatnonzero(tiles == left_tile)
    right = np.flatnonzero(tiles == right_tile)

    is_candidate = _candidate_pair_mask(members, shingle_sets, left, right, threshold)
    if left_tile == right_tile:
        is_candidate &= left[:, None] < right
    pivots = members["pivot"].to_numpy()
    in_pivot_cluster = members["in_circle"].to_numpy()
    if in_pivot_cluster.any():
        is_candidate &= ~(
            in_pivot_cluster[left, None]
            & in_pivot_cluster[right]
            & (pivots[left, None] == pivots[right])
        )
    # Deduplicate pairs that share several anchors by processing each pair only under the smallest one.
    smaller_anchors = [
        anchors[anchors < anchor]
        for anchors in arrays.from_list_array(members["anchors"])
    ]
    is_candidate &= _intersection_sizes(smaller_anchors, left, right) == 0

    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    is_candidate = is_candidate[row_mask][:, col_mask]
    is_match = is_candidate & is_similar(
        _intersection_sizes(shingle_sets, left, right),
        sizes[left, None] + sizes[right],
        threshold,
    )

    n_links = np.zeros(len(doc_ids), np.int64)
    n_links[left] += is_match @ n_copies[right]
    n_links[right] += n_copies[left] @ is_match
    id_ranks = np.argsort(np.argsort(doc_ids))
    match_rows, match_cols = np.nonzero(is_match)
    roots = np.sort(doc_ids)[
        _label_components(
            len(doc_ids), id_ranks[left][match_rows], id_ranks[right][match_cols]
        )[id_ranks]
    ]
    return pa.table(
        {
            "doc_id": doc_ids[n_links > 0],
            "root": roots[n_links > 0],
            "n_links": n_links[n_links > 0],
        }
    )


def _candidate_pair_mask(
    members: pa.Table,
    shingle_sets: Sequence[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Apply the length and prefix filters once per pair of groups, and expand the result to a mask of member pairs."""
    groups = (
        members["group_key"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    _, left_representatives, left_groups = np.unique(
        groups[left], return_index=True, return_inverse=True
    )
    _, right_representatives, right_groups = np.unique(
        groups[right], return_index=True, return_inverse=True
    )
    left = left[left_representatives]
    right = right[right_representatives]
    sizes = members["size"].to_numpy()
    passes_length_filter = is_similar(
        np.minimum(sizes[left, None], sizes[right]),
        sizes[left, None] + sizes[right],
        threshold,
    )
    prefixes = [
        shared[:length]
        for shared, length in zip(shingle_sets, members["n_prefix"].to_numpy())
    ]
    passes_prefix_filter = (groups[left, None] == groups[right]) | (
        _intersection_sizes(prefixes, left, right) > 0
    )
    return (passes_length_filter & passes_prefix_filter)[left_groups][:, right_groups]


def _intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute left-by-right intersection sizes by multiplying incidence matrices in blocks of bounded size.

    The result is not valid for a set paired with itself.
    """
    overlaps = np.zeros((len(left), len(right)), np.int64)
    set_indices = np.union1d(left, right)
    lengths = [len(sets[i]) for i in set_indices]
    if not any(lengths):
        return overlaps
    values = np.concatenate([sets[i] for i in set_indices])
    order = np.argsort(values)
    value_counts = np.diff(arrays.run_offsets(values[order]))
    # Only values that occur in at least two sets need a matrix column.
    row_indices = np.repeat(set_indices, lengths)[order][
        np.repeat(value_counts > 1, value_counts)
    ]
    offsets = arrays.lengths_to_offsets(value_counts[value_counts > 1])
    cols_per_block = max(1, _MAX_MATRIX_CELLS // len(sets))
    for start in range(0, len(offsets) - 1, cols_per_block):
        block_offsets = offsets[start : start + cols_per_block + 1]
        incidence = np.zeros((len(sets), len(block_offsets) - 1), np.float32)
        incidence[
            row_indices[block_offsets[0] : block_offsets[-1]],
            arrays.offsets_to_segment_ids(block_offsets),
        ] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component, given undirected edges."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
