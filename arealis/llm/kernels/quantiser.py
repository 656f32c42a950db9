"""A product quantiser of two halves, the order in which a query visits its cells, and the best entries found there."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush, heapreplace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from arealis.llm.kernels.arrays import positions_in_group, unpack_list_array, run_bounds

KMEANS_ITERATIONS = 15
# More than rounding can move an inner product, as a share of the product of the two lengths.
ROUNDING_TOLERANCE = 1e-12


class ProductQuantiser(NamedTuple):
    """Centroids for each half of a vector. Cell ``i * len(second) + j`` is the pair of centroids ``i`` and ``j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> ProductQuantiser:
        """K-means on each half, from its first distinct values. There may be fewer of those than ``n_centroids``."""
        return cls(
            *(
                _fit_k_means(half, n_centroids)
                for half in np.hsplit(sample, [sample.shape[1] // 2])
            )
        )

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def widened(self, width: int) -> ProductQuantiser:
        """The same cells for vectors of up to this width. The centroids are zero in any further components."""
        return self._replace(
            second=np.pad(self.second, [(0, 0), (0, max(width - self.width, 0))])
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = map(
            _nearest_centroids, np.hsplit(vectors, [self.first.shape[1]]), self
        )
        return (first * len(self.second) + second).astype(np.int32)

    def distances(self, queries: np.ndarray) -> list[np.ndarray]:
        """For each half, the distance from every query to every centroid: their inner product, negated."""
        return [
            -half @ centroids.T
            for half, centroids in zip(np.hsplit(queries, [self.first.shape[1]]), self)
        ]


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as a matrix of doubles, cut to the width or filled up with zeros."""
    values, bounds = unpack_list_array(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), np.diff(bounds).max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < np.diff(bounds)[:, None]] = values.to_numpy()
    return np.ascontiguousarray(matrix[:, :width])


def iter_cells_by_distance(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[float, int]]:
    """Every cell with its summed distance, nearest first. The heap holds only the frontier of the pairs visited."""
    rows = np.argsort(first)
    columns = np.argsort(second)
    down = first[rows].tolist()
    across = second[columns].tolist()
    rows = (rows * len(second)).tolist()
    columns = columns.tolist()
    last_row = len(rows) - 1
    last_column = len(columns) - 1
    frontier = [(down[0] + across[0], 0, 0)]
    while frontier:
        distance, i, j = frontier[0]
        yield distance, rows[i] + columns[j]
        if j < last_column:
            heapreplace(frontier, (down[i] + across[j + 1], i, j + 1))
        else:
            heappop(frontier)
        if not j and i < last_row:
            heappush(frontier, (down[i + 1] + across[0], i + 1, 0))


class VectorBatch(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch, width: int) -> VectorBatch:
        return cls(rows["id"].to_numpy(), vectors_to_matrix(rows["vector"], width))

    def take(self, index: np.ndarray) -> VectorBatch:
        return VectorBatch(self.ids[index], self.vectors[index])

    def contenders(self, k: int) -> np.ndarray:
        """Which can be among anyone's ``k`` nearest others: of equal vectors, one for each of the lowest ids."""
        kind = np.unique(
            self.vectors.view(f"V{8 * self.vectors.shape[1]}").ravel(),
            return_inverse=True,
        )[1]
        order = np.lexsort([self.ids, kind])
        order = order[run_bounds(kind[order], self.ids[order])[:-1]]
        return np.sort(order[positions_in_group(run_bounds(kind[order])) <= k])


def rerank(
    queries: VectorBatch,
    entries: VectorBatch,
    visits: Iterable[tuple[np.ndarray, slice]],
    k: int,
) -> list[np.ndarray]:
    """Query, entry and score of each query's ``k`` best entries with another id, of those in the ranges it visits.

    A matrix product only rules entries out, since its rounding depends on where an entry stands. The others are scored
    one by one, so that equal vectors tie exactly.
    """
    lengths = [np.linalg.norm(points.vectors, axis=1) for points in (queries, entries)]
    margins = ROUNDING_TOLERANCE * lengths[0] * lengths[1].max(initial=0)
    floors = np.full(len(queries.ids), -np.inf)
    found, n_found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))], 0

    def best() -> list[np.ndarray]:
        query, entry, score = map(np.concatenate, zip(*found))
        order = np.lexsort([entries.ids[entry], -score, query])
        rank = positions_in_group(run_bounds(query[order]))
        last = order[rank == k - 1]
        floors[query[last]] = score[last] - margins[query[last]]
        return [column[order[rank < k]] for column in (query, entry, score)]

    for visitors, stretch in visits:
        row, column = np.nonzero(
            queries.vectors[visitors] @ entries.vectors[stretch].T
            >= floors[visitors, None]
        )
        query, entry = visitors[row], column + stretch.start
        query, entry = (
            side[queries.ids[query] != entries.ids[entry]] for side in (query, entry)
        )
        found.append(
            (
                query,
                entry,
                np.einsum("ij,ij->i", queries.vectors[query], entries.vectors[entry]),
            )
        )
        if (n_found := n_found + len(query)) > 2 * k * len(floors):
            found, n_found = [best()], 0
    return best()


def _fit_k_means(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    distinct = np.sort(np.unique(sample, axis=0, return_index=True)[1])
    centroids = (
        sample[distinct[:n_centroids]]
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(KMEANS_ITERATIONS):
        nearest = _nearest_centroids(sample, centroids)
        counts = np.bincount(nearest, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(nearest, component, len(centroids)) for component in sample.T]
        )
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - np.square(centroids).sum(axis=1) / 2).argmax(axis=1)
