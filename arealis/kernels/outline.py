"""Polygon overlay: compute the boundary of the region that a set of edges covers under a fill rule.

Edges are noded by iterated snap rounding (Halperin and Packer 2002): every vertex and intersection defines a hot pixel
on the precision grid, and any edge passing through that pixel is snapped to its centre. Afterwards, no vertex lies
within half a grid step of a non-incident edge, so floating-point orientation tests are robust.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from arealis.kernels.arrays import (
    Edges,
    build_sweep_keys,
    iter_range_pairs,
    iter_interval_candidates,
    run_start_mask,
)

# Offset pixels slightly, so that no edge between grid points passes exactly through a pixel corner.
_PIXEL_SHIFT = 0.0010 + 0.0017j
# Rounding error, in grid steps, in the distance from a point to the longest possible edge.
_ROUNDING_TOLERANCE = 0.1
_MAX_PASSES = 200

FillRule = Callable[[np.ndarray], np.ndarray]


def even_odd(winding: np.ndarray) -> np.ndarray:
    return winding % 2 == 1


def covered_once(winding: np.ndarray) -> np.ndarray:
    """Fill rule for the union of outlines."""
    return winding >= 1


def covered_twice(winding: np.ndarray) -> np.ndarray:
    """Fill rule for the intersection of two outlines."""
    return winding >= 2


def min_coverage_rule(depth: int) -> FillRule:
    """Return a fill rule for the region covered by at least ``depth`` outlines."""
    return lambda winding: winding >= depth


def compute_outline(edges: Edges, fill_rule: FillRule) -> Edges:
    """Return the boundary edges of the filled region. They meet only at endpoints and have the interior on their left."""
    edges = _snap_round(edges.take(edges.start != edges.end))
    tail, head = assign_vertex_ids(edges)

    # Deduplicate coincident edges, weighting each by its number of forward copies minus reversed copies.
    sign = np.where(tail < head, 1, -1)
    segment_key = np.minimum(tail, head) * len(tail) + np.maximum(tail, head)
    _, first_idx, inverse_idx = np.unique(
        segment_key, return_index=True, return_inverse=True
    )
    weight = np.zeros(len(tail), np.int64)
    weight[first_idx] = np.bincount(inverse_idx, sign) * sign[first_idx]
    nonzero_idx = np.flatnonzero(weight)
    edges = edges.take(nonzero_idx)
    tail = tail[nonzero_idx]
    head = head[nonzero_idx]
    weight = weight[nonzero_idx]

    # The winding number beside a chain changes only at junctions, so one ray per chain is enough.
    degree = np.bincount(np.concatenate([tail, head]))
    is_chain_start = (tail != np.roll(head, 1)) | (degree[tail] != 2)
    is_chain_start[:1] = True
    probes = np.flatnonzero(is_chain_start)
    right_winding = np.where(tail < head, 0, -weight)[probes]
    for probe, edge, direction in iter_ray_hits(edges, probes):
        np.add.at(right_winding, probe, direction * weight[edge])
    right_winding = right_winding[np.cumsum(is_chain_start) - 1]

    right_filled = fill_rule(right_winding)
    oriented = edges._replace(
        start=np.where(right_filled, edges.end, edges.start),
        end=np.where(right_filled, edges.start, edges.end),
    )
    return oriented.take(fill_rule(right_winding + weight) != right_filled)


def merge_fragments(fragments: Edges) -> Edges:
    """Dissolve fragments into one outline. Each must be an outline that touches others only along axis-aligned lines.

    No intersections need to be computed, because edges running in opposite directions on each line cancel out.
    """
    for rotation in (1, -1j):
        start = fragments.start * rotation
        end = fragments.end * rotation
        is_vertical = start.real == end.real
        shape = np.concatenate([fragments.shape, fragments.shape[is_vertical]])
        point = np.concatenate([start, end[is_vertical]])
        order = np.lexsort((point.imag, point.real, shape))
        shape = shape[order]
        point = point[order] * np.conj(rotation) + 0
        net_flow = np.cumsum(
            np.concatenate([is_vertical, np.full(is_vertical.sum(), -1)])[order]
        )[:-1]
        interval_idx = np.flatnonzero(net_flow * (point[:-1] != point[1:]))
        is_reversed = net_flow[interval_idx] < 0
        remaining = Edges(
            shape[interval_idx],
            point[interval_idx + is_reversed],
            point[interval_idx + ~is_reversed],
            np.zeros(len(interval_idx), bool),
        )
        fragments = Edges.merge(fragments.take(~is_vertical), remaining)
    return fragments


def assign_vertex_ids(edges: Edges) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end vertex IDs of each edge, assigned in ``(shape, x, y)`` order."""
    points = np.concatenate([edges.start, edges.end])
    ranks = [
        np.tile(edges.shape, 2),
        *(
            np.unique(axis, return_inverse=True)[1]
            for axis in (points.real, points.imag)
        ),
    ]
    vertex_key = np.ravel_multi_index(
        ranks, [rank.max(initial=0) + 1 for rank in ranks]
    )
    return tuple(np.split(np.unique(vertex_key, return_inverse=True)[1], 2))


def iter_ray_hits(
    edges: Edges, probes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cast a ray down from just east of each probe edge's midpoint. Yield the probe, edge hit and direction (+1 or -1)."""
    midpoint = (edges.start[probes] + edges.end[probes]) / 2
    low = np.minimum(edges.start.real, edges.end.real)
    high = np.maximum(edges.start.real, edges.end.real)
    for edge, probe in iter_interval_candidates(
        edges.shape, low, high, edges.shape[probes], midpoint.real
    ):
        direction = ray_crossing(edges.start[edge], edges.end[edge], midpoint[probe])
        hit = (direction != 0) & (edge != probes[probe])
        yield probe[hit], edge[hit], direction[hit]


def ray_crossing(start: np.ndarray, end: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return +1 where an edge crosses the downward ray from its point eastward, -1 if westward, and 0 otherwise."""
    direction = (end.real > point.real).astype(np.int64) - (start.real > point.real)
    return direction * (direction * ((point - start) * np.conj(end - start)).imag > 0)


def _snap_round(edges: Edges) -> Edges:
    """Snap and split edges until they meet only at endpoints. Later passes recheck only what has changed."""
    converged = []
    is_dirty = np.ones(len(edges.shape), bool)
    for _ in range(_MAX_PASSES):
        edge, point = map(np.concatenate, zip(*_iter_hot_pixel_hits(edges, is_dirty)))
        if not len(edge):
            return Edges.merge(edges, *converged) if converged else edges
        edges, is_dirty = _split_edges_at_points(edges, edge, point)
        shape_changed = np.isin(edges.shape, edges.shape[is_dirty])
        converged.append(edges.take(~shape_changed))
        edges = edges.take(shape_changed)
        is_dirty = is_dirty[shape_changed]
    raise ArithmeticError("edges still cross after repeated snapping")


def _iter_hot_pixel_hits(
    edges: Edges, is_dirty: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(edge, point)`` pairs where an edge passes through the hot pixel of a vertex or intersection in its shape."""
    shape, start, end, _ = edges
    min_x = np.minimum(start.real, end.real)
    max_x = np.maximum(start.real, end.real)
    min_y = np.minimum(start.imag, end.imag)
    max_y = np.maximum(start.imag, end.imag)
    rotation = np.conj(end - start) / np.abs(end - start)

    def signed_distance(edge: np.ndarray, point: np.ndarray) -> np.ndarray:
        return ((point - start[edge]) * rotation[edge]).imag

    def filter_pixel_hits(
        edge: np.ndarray, point: np.ndarray, distance: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(
            (np.abs(distance) < 1) & (point != start[edge]) & (point != end[edge])
        )
        edge, point, edge_rotation = (
            edge[candidates],
            point[candidates],
            rotation[edge[candidates]],
        )
        hit = (
            np.abs(distance[candidates] + (_PIXEL_SHIFT * edge_rotation).imag)
            <= (np.abs(edge_rotation.real) + np.abs(edge_rotation.imag)) / 2
        )
        hit &= (min_x[edge] <= point.real) & (point.real <= max_x[edge])
        hit &= (min_y[edge] <= point.imag) & (point.imag <= max_y[edge])
        return edge[hit], point[hit]

    low, high = build_sweep_keys((shape, min_x), (shape, max_x))
    order, intersections = np.argsort(low), []
    for i, j in iter_range_pairs(
        np.arange(1, len(order) + 1), np.searchsorted(low[order], high[order], "right")
    ):
        i, j = order[i], order[j]
        candidates = np.flatnonzero(
            (min_y[i] <= max_y[j])
            & (min_y[j] <= max_y[i])
            & (is_dirty[i] | is_dirty[j])
        )
        i = i[candidates]
        j = j[candidates]
        crosses = np.ones(len(candidates), bool)
        for edge, other in ((i, j), (j, i)):
            start_dist = signed_distance(edge, start[other])
            end_dist = signed_distance(edge, end[other])
            crosses &= (np.minimum(start_dist, end_dist) < -_ROUNDING_TOLERANCE) & (
                np.maximum(start_dist, end_dist) > _ROUNDING_TOLERANCE
            )
            yield filter_pixel_hits(edge, start[other], start_dist)
        i = i[crosses]
        j = j[crosses]
        fraction = start_dist[crosses] / (start_dist[crosses] - end_dist[crosses])
        intersection = start[i] + np.rint((end[i] - start[i]) * fraction - _PIXEL_SHIFT)
        intersections.append((shape[i], intersection))
        for edge in (
            i,
            j,
        ):  # Skip the hit test, which could fail due to rounding at the pixel boundary
            is_interior = (intersection != start[edge]) & (intersection != end[edge])
            yield edge[is_interior], intersection[is_interior]

    shape_ids, intersection = map(np.concatenate, zip(*intersections))
    order = np.lexsort((intersection, shape_ids))
    distinct_idx = order[run_start_mask(shape_ids[order], intersection[order])]
    shape_ids = shape_ids[distinct_idx]
    intersection = intersection[distinct_idx]
    for edge, index in iter_interval_candidates(
        shape, min_x, max_x, shape_ids, intersection.real
    ):
        yield filter_pixel_hits(
            edge, intersection[index], signed_distance(edge, intersection[index])
        )


def _split_edges_at_points(
    edges: Edges, edge: np.ndarray, point: np.ndarray
) -> tuple[Edges, np.ndarray]:
    """Split each listed edge at its paired points. Also return a mask of the newly created edges."""
    delta = point - edges.start[edge]
    order = np.lexsort((np.abs(delta.real) + np.abs(delta.imag), edge))
    part_counts = np.bincount(edge, minlength=len(edges.shape)) + 1
    result = edges.take(np.repeat(np.arange(len(part_counts)), part_counts))
    position = edge[order] + np.arange(len(edge))
    result.end[position] = result.start[position + 1] = point[order]
    has_length = result.start != result.end
    return result.take(has_length), np.repeat(part_counts > 1, part_counts)[has_length]
