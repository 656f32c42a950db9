"""Flat NumPy views of nested Arrow columns, and vectorized indexing helpers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def expand_run_lengths(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key differs from the previous element."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def next_in_run(key: np.ndarray) -> np.ndarray:
    """Return the index of the next element with the same key, wrapping around within each run. ``key`` must be sorted."""
    is_start = run_start_mask(key)
    next_idx = np.arange(1, len(key) + 1)
    next_idx[np.roll(is_start, -1)] = np.flatnonzero(is_start)
    return next_idx


def rank_linked_lists(successor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's root and the number of forward steps to it, using pointer doubling.

    The root of a list is its tail, which is its own successor. The root of a cycle is its lowest index.
    """
    indices = np.arange(len(successor))
    root = np.where(successor == indices, indices - len(indices), indices)
    steps = np.zeros(len(indices), np.int64)
    stride = 1
    while (improved := root[successor] < root).any():
        root = np.where(improved, root[successor], root)
        steps = np.where(improved, steps[successor] + stride, steps)
        successor = successor[successor]
        stride = 2 * stride
    return indices[root], steps


def chunks(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return one or more consecutive slices, each with a total size of about ``target_size``."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return map(slice, [0, *split_points], [*split_points, len(sizes)])


def flatten_list_array(list_array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values of a list array and the length of each list. Null lists are treated as empty."""
    return list_array.flatten(), list_array.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def build_list_array(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


def points_from_arrow(
    structs: pa.StructArray, x: str = "x", y: str = "y"
) -> np.ndarray:
    return structs.field(x).to_numpy(zero_copy_only=False) + 1j * structs.field(
        y
    ).to_numpy(zero_copy_only=False)


def points_to_arrow(points: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays([points.real, points.imag], ["x", "y"])


class Edges(NamedTuple):
    """Directed edges of a batch of shapes, sorted by shape and snapped to an integer grid with ``scale`` steps per unit.

    Every vertex of a shape has equal in-degree and out-degree. A seam is an edge added when a shape is split.
    """

    shape: np.ndarray
    start: np.ndarray
    end: np.ndarray
    seam: np.ndarray

    @classmethod
    def read(cls, column: pa.Array, scale: float) -> Edges:
        values, sizes = flatten_list_array(column)
        start, end = (
            np.rint(points_from_arrow(values, *fields) * scale)
            for fields in (("x0", "y0"), ("x1", "y1"))
        )
        return cls(
            expand_run_lengths(sizes)[0],
            start,
            end,
            values.field("seam").to_numpy(zero_copy_only=False),
        )

    @classmethod
    def merge(cls, *parts: Edges) -> Edges:
        edges = cls(*map(np.concatenate, zip(*parts)))
        return edges.take(np.argsort(edges.shape, kind="stable"))

    def take(self, index: np.ndarray) -> Edges:
        return self._make(column[index] for column in self)

    def write(self, n_shapes: int, scale: float) -> pa.Array:
        coordinates = [
            axis / scale
            for point in (self.start, self.end)
            for axis in (point.real, point.imag)
        ]
        values = pa.StructArray.from_arrays(
            [*coordinates, self.seam], ["x0", "y0", "x1", "y1", "seam"]
        )
        return build_list_array(values, np.bincount(self.shape, minlength=n_shapes))


class Shapes(NamedTuple):
    """A flattened multipolygon column: the vertices of its closed rings, plus list lengths at each nesting level."""

    points: np.ndarray
    ring_sizes: np.ndarray
    polygon_sizes: np.ndarray
    shape_sizes: np.ndarray

    @classmethod
    def read(cls, column: pa.Array) -> Shapes:
        polygons, shape_sizes = flatten_list_array(column)
        rings, polygon_sizes = flatten_list_array(polygons)
        vertices, ring_sizes = flatten_list_array(rings)
        return cls(points_from_arrow(vertices), ring_sizes, polygon_sizes, shape_sizes)

    def write(self) -> pa.Array:
        return build_list_array(
            build_list_array(
                build_list_array(points_to_arrow(self.points), self.ring_sizes),
                self.polygon_sizes,
            ),
            self.shape_sizes,
        )

    def owners(self) -> np.ndarray:
        """Return the shape index of each vertex."""
        return np.repeat(
            np.repeat(expand_run_lengths(self.shape_sizes)[0], self.polygon_sizes),
            self.ring_sizes,
        )

    def edges(self, scale: float) -> Edges:
        points = np.rint(self.points * scale)
        end_idx = np.flatnonzero(expand_run_lengths(self.ring_sizes)[1])
        return Edges(
            self.owners()[end_idx],
            points[end_idx - 1],
            points[end_idx],
            np.zeros(len(end_idx), bool),
        )


def iter_range_pairs(
    start: np.ndarray, stop: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs ``(i, j)`` with ``start[i] <= j < stop[i]``, in cache-sized chunks."""
    sizes = np.maximum(stop - start, 0)
    for chunk in chunks(sizes, 1 << 17):
        run_ids, offsets = expand_run_lengths(sizes[chunk])
        yield run_ids + chunk.start, start[chunk][run_ids] + offsets


def build_sweep_keys(*positions: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Encode ``(shape, x)`` pairs as sort keys with a disjoint range per shape. Close values may round to the same key."""
    stride = 4 * max(np.abs(x).max(initial=1) for _, x in positions)
    return [shape * stride + x for shape, x in positions]


def iter_interval_candidates(
    interval_shape: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    point_shape: np.ndarray,
    x: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of candidate ``(interval, point)`` indices, including every same-shape pair with ``low <= x <= high``."""
    low, high, x = build_sweep_keys(
        (interval_shape, low), (interval_shape, high), (point_shape, x)
    )
    order = np.argsort(x)
    x = x[order]
    for interval_idx, sorted_idx in iter_range_pairs(
        np.searchsorted(x, low), np.searchsorted(x, high, "right")
    ):
        yield interval_idx, order[sorted_idx]
