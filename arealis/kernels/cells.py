"""Voronoi cell construction by clipping convex cells against the bisectors between sites."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from arealis.kernels.arrays import next_in_run, run_start_mask, expand_run_lengths


class CellVertices(NamedTuple):
    """Vertices of a batch of convex cells, sorted by cell. ``settled`` marks vertices that no site can clip."""

    cell: np.ndarray
    point: np.ndarray
    settled: np.ndarray

    def take(self, index: np.ndarray) -> CellVertices:
        return self._make(column[index] for column in self)


def clip_voronoi_cells(
    vertices: CellVertices, sites: np.ndarray, candidates: np.ndarray, tolerance: float
) -> tuple[CellVertices, np.ndarray]:
    """Clip each cell until none of its vertices is closer to a candidate site than to its own site, ``sites[cell]``.

    Return the clipped vertices and the ``(cell, candidate)`` index pairs whose bisectors were applied, sorted by cell.
    """
    tree = _KDTree(candidates)
    finished = [vertices.take(slice(0))]
    applied_keys = np.empty(0, np.int64)
    # Start with a small search radius to find a site's true neighbours before sites that only affect a distant vertex.
    radius = tree.nearest(sites, sites, np.full(len(sites), np.inf))[1]
    while len(vertices.cell):
        pending = np.flatnonzero(~vertices.settled)
        cell = vertices.cell[pending]
        query_point = vertices.point[pending]
        site = sites[cell]
        is_far = np.abs(query_point - site) > 2 * radius[cell]
        query_point[is_far] = (
            site[is_far]
            + np.exp(1j * np.angle((query_point - site)[is_far]))
            * 2
            * radius[cell[is_far]]
        )
        neighbour = tree.nearest(query_point, site, np.abs(query_point - site))[0]
        pair_key = cell * len(candidates) + neighbour
        # Apply each bisector to a cell at most once, so that rounding errors cannot cause an infinite loop.
        needs_clip = (neighbour >= 0) & (
            np.searchsorted(applied_keys, pair_key)
            == np.searchsorted(applied_keys, pair_key, "right")
        )
        needs_clip[needs_clip] = (
            _signed_bisector_distance(
                vertices.point[pending[needs_clip]],
                site[needs_clip],
                candidates[neighbour[needs_clip]],
            )
            > tolerance
        )
        vertices.settled[pending] = ~needs_clip & ~is_far

        new_keys = np.sort(pair_key[needs_clip])
        new_keys = new_keys[run_start_mask(new_keys)]
        applied_keys = np.sort(np.concatenate([applied_keys, new_keys]))
        cell, neighbour = np.divmod(new_keys, len(candidates))
        vertices = clip(vertices, sites, cell, candidates[neighbour], tolerance)
        is_active = np.isin(vertices.cell, vertices.cell[~vertices.settled])
        finished.append(vertices.take(~is_active))
        vertices = vertices.take(is_active)
        radius = 3 * radius
    return _concat_sorted_by_cell(finished), np.stack(
        np.divmod(applied_keys, len(candidates))
    )


def clip(
    vertices: CellVertices,
    sites: np.ndarray,
    cell: np.ndarray,
    neighbour: np.ndarray,
    tolerance: float,
) -> CellVertices:
    """Clip cells against the bisector of each ``(cell, neighbour)`` pair, sorted by cell. Empty cells are dropped."""
    pair_rank = expand_run_lengths(np.bincount(cell))[1]
    finished = []
    for rank in range(pair_rank.max(initial=-1) + 1):
        other_sites = sites.copy()
        other_sites[cell[pair_rank == rank]] = neighbour[pair_rank == rank]
        is_active = (other_sites != sites)[vertices.cell]
        finished.append(vertices.take(~is_active))
        vertices = vertices.take(is_active)

        next_idx = next_in_run(vertices.cell)
        start_dist = _signed_bisector_distance(
            vertices.point, sites[vertices.cell], other_sites[vertices.cell]
        )
        end_dist = start_dist[next_idx]
        is_inside = start_dist <= tolerance
        crosses = (np.minimum(start_dist, end_dist) < -tolerance) & (
            np.maximum(start_dist, end_dist) > tolerance
        )
        start = vertices.point[crosses]
        end = vertices.point[next_idx[crosses]]
        sizes = is_inside.astype(np.int64) + crosses
        vertices = vertices.take(expand_run_lengths(sizes)[0])
        inserted_idx = np.cumsum(sizes)[crosses] - 1
        vertices.point[inserted_idx] = start + (end - start) * (
            start_dist[crosses] / (start_dist[crosses] - end_dist[crosses])
        )
        vertices.settled[inserted_idx] = False
        vertices = vertices.take(np.bincount(vertices.cell)[vertices.cell] >= 3)
    return _concat_sorted_by_cell([*finished, vertices])


def _signed_bisector_distance(
    point: np.ndarray, site: np.ndarray, neighbour: np.ndarray
) -> np.ndarray:
    """Return the signed distance from a point to the perpendicular bisector, positive on the neighbour's side."""
    return (
        (point - (site + neighbour) / 2)
        * (np.conj(neighbour - site) / np.abs(neighbour - site))
    ).real


def _concat_sorted_by_cell(parts: list[CellVertices]) -> CellVertices:
    vertices = CellVertices(*map(np.concatenate, zip(*parts)))
    return vertices.take(np.argsort(vertices.cell, kind="stable"))


class _KDTree:
    """Array-backed k-d tree. Each node covers a contiguous range and is identified by the index of its median."""

    def __init__(self, points: np.ndarray):
        n = len(points)
        self.index = np.arange(n)
        self.children = np.full((n, 2), -1)
        self.low = np.empty(n, complex)
        self.high = np.empty(n, complex)
        start, stop = np.array([0]), np.array([n])
        while len(start):
            node, offset = expand_run_lengths(stop - start)
            position, run_starts, median = (
                start[node] + offset,
                np.flatnonzero(offset == 0),
                (start + stop) // 2,
            )
            x, y = points[self.index[position]].real, points[self.index[position]].imag
            low, high = (
                ufunc.reduceat(x, run_starts) + 1j * ufunc.reduceat(y, run_starts)
                for ufunc in (np.minimum, np.maximum)
            )
            self.low[median], self.high[median] = low, high
            split_on_x = (high - low).real >= (high - low).imag
            self.index[position] = self.index[
                position[np.lexsort((np.where(split_on_x[node], x, y), node))]
            ]
            start = np.stack([start, median + 1], 1)
            stop = np.stack([median, stop], 1)
            self.children[median] = np.where(start < stop, (start + stop) // 2, -1)
            start, stop = start[start < stop], stop[start < stop]
        self.points = points[self.index]

    def nearest(
        self, queries: np.ndarray, excluded: np.ndarray, max_distance: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of and distance to each query's nearest non-excluded point; the index is -1 if none is in range."""
        best_idx = np.full(len(queries), -1)
        best_dist = max_distance.copy()
        query = np.arange(len(queries))
        node = np.full(len(queries), len(self.points) // 2)
        while len(query):
            distance = np.abs(self.points[node] - queries[query])
            distance[self.points[node] == excluded[query]] = np.inf
            improved = np.flatnonzero(distance < best_dist[query])
            np.minimum.at(best_dist, query[improved], distance[improved])
            improved = improved[distance[improved] == best_dist[query[improved]]]
            best_idx[query[improved]] = self.index[node[improved]]

            query = np.repeat(query, 2)
            node = self.children[node].ravel()
            below = self.low[node] - queries[query]
            above = queries[query] - self.high[node]
            bbox_offset = np.maximum(
                np.maximum(below.view(float), above.view(float)), 0
            ).view(complex)
            to_visit = np.flatnonzero(
                (node >= 0) & (np.abs(bbox_offset) < best_dist[query])
            )
            query, node = query[to_visit], node[to_visit]
        return best_idx, best_dist
