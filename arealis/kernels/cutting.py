"""Subdivision of shapes along axis-aligned lines, closing each piece with seam edges."""

from __future__ import annotations

import numpy as np

from arealis.kernels.arrays import Edges, run_start_mask, expand_run_lengths


def subdivide(
    edges: Edges, split_threshold: int, max_edges: int
) -> tuple[Edges, np.ndarray]:
    """Bisect shapes with over ``split_threshold`` edges down to ``max_edges``. Also return each piece's source shape."""
    edges, source_ids = _renumber_shapes(edges)
    # Edges that coincide or share a vertex can never be separated, so cap the depth based on the shape's edge count.
    sizes = np.bincount(edges.shape)
    remaining_depth = np.where(
        sizes > split_threshold, 2 * np.ceil(np.log2(sizes / max_edges)) + 4, 0
    )
    pieces = [edges.take(slice(0))]
    piece_source_ids = [source_ids[:0]]
    n_pieces = 0
    while len(source_ids):
        is_leaf = (np.bincount(edges.shape) <= max_edges) | (remaining_depth <= 0)
        leaf_edges, _ = _renumber_shapes(edges.take(is_leaf[edges.shape]))
        pieces.append(leaf_edges._replace(shape=leaf_edges.shape + n_pieces))
        piece_source_ids.append(source_ids[is_leaf])
        n_pieces += is_leaf.sum()
        edges, oversized_ids = _renumber_shapes(edges.take(~is_leaf[edges.shape]))
        edges, parent, _, _ = bisect_shapes(edges, *_bounding_boxes(edges))
        source_ids = source_ids[oversized_ids][parent]
        remaining_depth = remaining_depth[oversized_ids][parent] - 1
    source_ids = np.concatenate(piece_source_ids)
    order = np.argsort(source_ids, kind="stable")
    rank = np.argsort(order)
    return (
        Edges.merge(*(piece._replace(shape=rank[piece.shape]) for piece in pieces)),
        source_ids[order],
    )


def bisect_shapes(
    edges: Edges, low: np.ndarray, high: np.ndarray
) -> tuple[Edges, np.ndarray, np.ndarray, np.ndarray]:
    """Split each shape at the midpoint of the longer axis of its bounding box, given by corners ``low`` and ``high``.

    Return the edges of the non-empty halves and, for each half, its parent shape and the corners of its box.
    """
    split_on_x = (high - low).real >= (high - low).imag
    midpoint = np.rint((low + high) / 2)
    rotation = np.where(
        split_on_x, 1, -1j
    )  # Rotate by 90 degrees where needed so that every split line is vertical
    split_coord = (midpoint * rotation).real
    edges = edges._replace(
        start=edges.start * rotation[edges.shape], end=edges.end * rotation[edges.shape]
    )

    # Interpolate from the left endpoint, so that an edge shared by two shapes is split at the same point in both.
    left = np.minimum(edges.start, edges.end)
    right = np.maximum(edges.start, edges.end)
    crosses = (left.real < split_coord[edges.shape]) & (
        split_coord[edges.shape] < right.real
    )
    left, delta, x = (
        left[crosses],
        (right - left)[crosses],
        split_coord[edges.shape[crosses]],
    )
    edge_idx, offsets = expand_run_lengths(crosses + 1)
    edges = edges.take(edge_idx)
    second_idx = np.flatnonzero(offsets)
    edges.end[second_idx - 1] = edges.start[second_idx] = x + 1j * np.rint(
        left.imag + delta.imag * (x - left.real) / delta.real
    )

    x = split_coord[edges.shape]
    edges = edges._replace(
        shape=2 * edges.shape + (edges.start.real + edges.end.real >= 2 * x)
    )
    edges = Edges.merge(
        edges, _build_seam_edges(edges, edges.end.real == x, edges.start.real == x)
    )
    inverse_rotation = np.conj(rotation)[edges.shape // 2]
    edges, half_ids = _renumber_shapes(
        edges._replace(
            start=edges.start * inverse_rotation, end=edges.end * inverse_rotation
        )
    )

    parent = half_ids // 2
    is_upper = half_ids % 2 == 1
    low = low[parent]
    high = high[parent]
    split_on_x = split_on_x[parent]
    split_coord = split_coord[parent]
    low = np.where(
        is_upper,
        np.where(split_on_x, split_coord + 1j * low.imag, low.real + 1j * split_coord),
        low,
    )
    high = np.where(
        is_upper,
        high,
        np.where(
            split_on_x, split_coord + 1j * high.imag, high.real + 1j * split_coord
        ),
    )
    return edges, parent, low, high


def _build_seam_edges(
    edges: Edges, ends_on_line: np.ndarray, starts_on_line: np.ndarray
) -> Edges:
    """Close each half with edges along the split line, from where its boundary reaches the line to where it leaves."""
    half_ids = np.concatenate([edges.shape[ends_on_line], edges.shape[starts_on_line]])
    point = np.concatenate([edges.end[ends_on_line], edges.start[starts_on_line]])
    order = np.lexsort((point.imag, half_ids))
    half_ids, point = half_ids[order], point[order]
    net_flow = np.cumsum(np.where(order < ends_on_line.sum(), 1, -1))[:-1] * (
        point[:-1] != point[1:]
    )
    interval_idx = expand_run_lengths(np.abs(net_flow))[0]
    is_reversed = net_flow[interval_idx] < 0
    return Edges(
        half_ids[interval_idx],
        point[interval_idx + is_reversed],
        point[interval_idx + ~is_reversed],
        np.ones(len(interval_idx), bool),
    )


def _renumber_shapes(edges: Edges) -> tuple[Edges, np.ndarray]:
    """Renumber non-empty shapes consecutively from 0. Also return their original IDs."""
    is_start = run_start_mask(edges.shape)
    return edges._replace(shape=np.cumsum(is_start) - 1), edges.shape[is_start]


def _bounding_boxes(edges: Edges) -> tuple[np.ndarray, np.ndarray]:
    run_starts = np.flatnonzero(run_start_mask(edges.shape))
    x = edges.start.real
    y = edges.start.imag
    return tuple(
        ufunc.reduceat(x, run_starts) + 1j * ufunc.reduceat(y, run_starts)
        for ufunc in (np.minimum, np.maximum)
    )
