"""Topology-preserving Douglas-Peucker simplification: a valid multipolygon stays valid (Saalfeld 1999)."""

from __future__ import annotations

import numpy as np

from arealis.kernels.arrays import (
    Shapes,
    iter_range_pairs,
    iter_interval_candidates,
    run_start_mask,
    expand_run_lengths,
)
from arealis.kernels.outline import ray_crossing

_STRIP_VERTICES = 1024


def simplify_shapes(
    shapes: Shapes,
    tolerance: float,
    clearance: float,
    obstacles: tuple[np.ndarray, np.ndarray] | None = None,
) -> Shapes:
    """Remove vertices that are within ``tolerance`` of a shortcut, the segment that replaces a chain of edges.

    A shortcut is rejected if it would collapse its ring, move the boundary across a retained vertex of the same shape,
    or come within ``clearance`` of one. ``obstacles`` is a ``(shape indexes, points)`` tuple of extra points to treat
    as retained vertices of those shapes.
    """
    points = shapes.points
    shape = shapes.owners()
    ring = expand_run_lengths(shapes.ring_sizes)[0]
    is_ring_start = run_start_mask(ring)
    is_ring_end = np.roll(is_ring_start, -1)
    if obstacles:
        shape = np.concatenate([shape, obstacles[0]])
        points = np.concatenate([points, obstacles[1]])
    obstacle_idx = np.arange(len(ring), len(points))
    is_touch_point = _touch_point_mask(
        shape, points, np.pad(is_ring_end, (0, len(obstacle_idx)))
    )[: len(ring)]
    keep = (
        is_ring_start
        | is_ring_end
        | is_touch_point
        | np.roll(is_touch_point, 1)
        | np.roll(is_touch_point, -1)
    )

    while True:
        first, last = _find_shortcuts(keep)
        while len(first):
            farthest, distance = _find_farthest_vertices(points, first, last)
            first, farthest, last = (
                index[distance > tolerance] for index in (first, farthest, last)
            )
            keep[farthest] = True
            first, last = np.concatenate([first, farthest]), np.concatenate(
                [farthest, last]
            )
            first, last = first[last - first > 1], last[last - first > 1]

        first, last = _find_shortcuts(keep)
        farthest, distance = _find_farthest_vertices(points, first, last)
        error_order = np.lexsort((-distance, ring[first]))
        worst_per_ring = error_order[run_start_mask(ring[first][error_order])]
        rejected = worst_per_ring[
            np.bincount(ring[keep])[ring[first[worst_per_ring]]] < 4
        ]
        if not len(rejected):
            retained = np.concatenate([np.flatnonzero(keep), obstacle_idx])
            rejected = _find_obstructed_shortcuts(
                points, shape, retained, first, last, distance + clearance, clearance
            )
        if not len(rejected):
            return shapes._replace(
                points=shapes.points[keep], ring_sizes=np.bincount(ring[keep])
            )
        keep[farthest[rejected]] = True


def _touch_point_mask(
    shape: np.ndarray, points: np.ndarray, is_ring_end: np.ndarray
) -> np.ndarray:
    """Return a mask of the vertices where two rings of the same shape touch."""
    order = np.lexsort((points.imag, points.real, shape))
    location_id = np.empty_like(order)
    location_id[order] = np.cumsum(run_start_mask(shape[order], points[order])) - 1
    return np.bincount(location_id[~is_ring_end])[location_id] > 1


def _find_shortcuts(keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    retained = np.flatnonzero(keep)
    has_gap = np.diff(retained) > 1
    return retained[:-1][has_gap], retained[1:][has_gap]


def _point_segment_distance(
    start: np.ndarray, end: np.ndarray, point: np.ndarray
) -> np.ndarray:
    fraction = ((point - start) / np.where(start == end, 1, end - start)).real
    return np.abs(point - start - np.clip(fraction, 0, 1) * (end - start))


def _find_farthest_vertices(
    points: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of the skipped vertex that is farthest from each shortcut."""
    shortcut, offset = expand_run_lengths(last - first - 1)
    vertex = first[shortcut] + 1 + offset
    distance = _point_segment_distance(
        points[first][shortcut], points[last][shortcut], points[vertex]
    )
    max_distance = np.maximum.reduceat(distance, np.flatnonzero(offset == 0))
    maxima = np.flatnonzero(distance == max_distance[shortcut])
    return vertex[maxima[run_start_mask(shortcut[maxima])]], max_distance


def _find_obstructed_shortcuts(
    points: np.ndarray,
    shape: np.ndarray,
    retained: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    radius: np.ndarray,
    clearance: float,
) -> np.ndarray:
    """Find shortcuts with a retained vertex within ``clearance``, or between them and the chain they replace."""
    start = points[first]
    end = points[last]
    obstructed = []
    min_x = np.minimum(start.real, end.real) - radius
    max_x = np.maximum(start.real, end.real) + radius
    # Search by x within horizontal strips, to limit the number of candidates on a north-south coastline.
    strips = np.sort(points[retained].imag)[_STRIP_VERTICES::_STRIP_VERTICES]
    first_strip = np.searchsorted(strips, np.minimum(start.imag, end.imag) - radius)
    parent, offset = expand_run_lengths(
        np.searchsorted(strips, np.maximum(start.imag, end.imag) + radius)
        - first_strip
        + 1
    )
    span_key = shape[first[parent]] * (len(strips) + 1) + first_strip[parent] + offset
    vertex_key = shape[retained] * (len(strips) + 1) + np.searchsorted(
        strips, points[retained].imag
    )
    for span, vertex in iter_interval_candidates(
        span_key, min_x[parent], max_x[parent], vertex_key, points[retained].real
    ):
        shortcut = parent[span]
        point = points[retained[vertex]]
        distance = _point_segment_distance(start[shortcut], end[shortcut], point)
        is_near = (
            (distance <= radius[shortcut])
            & (point != start[shortcut])
            & (point != end[shortcut])
        )
        shortcut = shortcut[is_near]
        point = point[is_near]
        distance = distance[is_near]
        winding = ray_crossing(end[shortcut], start[shortcut], point)
        for pair, edge in iter_range_pairs(first[shortcut], last[shortcut]):
            np.add.at(
                winding, pair, ray_crossing(points[edge], points[edge + 1], point[pair])
            )
        obstructed.append(shortcut[(winding != 0) | (distance < clearance)])
    return np.concatenate(obstructed)
