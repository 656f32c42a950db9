"""Assembles boundary edges into valid polygons."""

from __future__ import annotations

import numpy as np

from arealis.kernels.arrays import (
    Edges,
    Shapes,
    next_in_run,
    rank_linked_lists,
    run_start_mask,
)
from arealis.kernels.outline import iter_ray_hits, assign_vertex_ids


def polygonise(edges: Edges, n_shapes: int, scale: float) -> Shapes:
    """Build polygons from simple rings, with anticlockwise shells and clockwise holes.

    Each ring starts at its westernmost vertex. Sliver rings no wider than the precision grid can resolve are dropped,
    because they are rounding artefacts.
    """
    tail, head = assign_vertex_ids(edges)
    order = np.argsort(tail * len(tail) + head)
    edges = edges.take(order)
    tail = tail[order]
    head = head[order]

    # Tracing along the interior side separates polygons that touch at a point. Tracing along the exterior side within
    # each resulting cycle then separates a shell from the holes that touch it.
    root, steps_to_root = rank_linked_lists(
        _find_next_edges(edges, tail, head, clockwise=True)
    )
    if not run_start_mask(tail).all():
        next_in_cycle = _find_next_edges(
            edges, tail * len(tail) + root, head * len(tail) + root, clockwise=False
        )
        root, steps_to_root = rank_linked_lists(next_in_cycle)
    roots, ring, size = np.unique(root, return_inverse=True, return_counts=True)

    origin = edges.start[root]
    area = (
        np.bincount(ring, (np.conj(edges.start - origin) * (edges.end - origin)).imag)
        / 2
    )
    is_valid = np.abs(area) > np.bincount(ring, np.abs(edges.end - edges.start))
    shell = _find_enclosing_shells(edges, roots, ring, area)
    valid_rings = np.flatnonzero(is_valid & is_valid[shell])
    valid_rings = valid_rings[np.lexsort((area[valid_rings] < 0, shell[valid_rings]))]

    offset = np.full(len(roots), -1)
    offset[valid_rings] = np.cumsum(size[valid_rings] + 1) - size[valid_rings] - 1
    edge_mask = offset[ring] >= 0
    points = np.empty((size[valid_rings] + 1).sum(), complex)
    points[(offset[ring] + size[ring] - steps_to_root)[edge_mask]] = edges.start[
        edge_mask
    ]
    points[offset[valid_rings]] = edges.start[roots[valid_rings]]

    shells, polygon_sizes = np.unique(shell[valid_rings], return_counts=True)
    shape_sizes = np.bincount(edges.shape[roots[shells]], minlength=n_shapes)
    return Shapes(
        points.real / scale + 1j * (points.imag / scale),
        size[valid_rings] + 1,
        polygon_sizes,
        shape_sizes,
    )


def _find_next_edges(
    edges: Edges, tail: np.ndarray, head: np.ndarray, clockwise: bool
) -> np.ndarray:
    """Return each edge's successor: the next edge in angular order around its head vertex."""
    vertex = np.concatenate([head, tail])
    angle = np.angle(np.concatenate([edges.start - edges.end, edges.end - edges.start]))
    order = np.lexsort((-angle if clockwise else angle, vertex))
    successor = np.empty_like(order)
    successor[order] = order[next_in_run(vertex[order])]
    return successor[: len(head)] - len(head)


def _find_enclosing_shells(
    edges: Edges, roots: np.ndarray, ring: np.ndarray, area: np.ndarray
) -> np.ndarray:
    """Map each hole to its smallest enclosing shell, and each shell to itself."""
    holes = np.flatnonzero(area < 0)
    hits = [
        holes[probe] * len(area) + ring[edge]
        for probe, edge, _ in iter_ray_hits(edges, roots[holes])
    ]
    pair, crossings = np.unique(np.concatenate(hits), return_counts=True)
    hole, enclosing = np.divmod(pair[crossings % 2 == 1], max(len(area), 1))
    order = np.lexsort((area[enclosing], area[enclosing] < 0, hole))
    innermost = order[run_start_mask(hole[order])]
    shell = np.arange(len(area))
    shell[hole[innermost]] = enclosing[innermost]
    return shell
