"""Feature vectors and covariance-based linear models (ridge regression and PCA)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    expr,
    lit,
    min_by,
    posexplode,
    signum,
)

from arealis.runtime import materialise_with_count

MIN_PARTITION_ROWS = 2_000
MAX_PARTITION_ROWS = 200_000
SMALL_PARTITIONS = 32


class Vectors:
    """Materialised rows with a unique ``key`` and a ``vector`` of ``width`` doubles, for iterative algorithms."""

    def __init__(self, rows: DataFrame, key: str, width: int):
        self.rows, self.count = materialise_with_count(rows)
        self.key, self.width = key, width

    def in_fixed_order(self) -> DataFrame:
        """Partition and sort the rows deterministically, so that seeded random operations are reproducible."""
        min_partitions = min(
            math.ceil(self.count / MIN_PARTITION_ROWS), SMALL_PARTITIONS
        )
        n_partitions = max(
            min_partitions, math.ceil(self.count / MAX_PARTITION_ROWS), 1
        )
        return (
            self.rows.select(self.key, "vector")
            .repartition(n_partitions, self.key)
            .sortWithinPartitions(self.key)
        )


class Moments(NamedTuple):
    count: int
    mean: np.ndarray
    scatter: np.ndarray


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def double_array(values: np.ndarray | list[float]) -> str:
    """Format the values as a SQL ``array<double>`` literal."""
    return f"cast(array({', '.join(f'{float(value)!r}D' for value in values)}) as array<double>)"


def dot(vector: str, weights: np.ndarray) -> Column:
    return expr(
        f"aggregate(zip_with({vector}, {double_array(weights)}, (v, w) -> v * w), 0D, (sum, t) -> sum + t)"
    )


def compute_moments(rows: DataFrame, vector: Column | str, width: int) -> Moments:
    """Compute the count, mean and scatter matrix in one pass. Each task emits one small Gram matrix."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width + 1, width + 1))
        for batch in batches:
            matrix = np.column_stack(
                [np.ones(batch.num_rows), as_matrix(batch.column(0), width)]
            )
            gram += matrix.T @ matrix
        yield pa.record_batch({"entry": np.arange(gram.size), "product": gram.ravel()})

    sums = (
        rows.select(vector)
        .mapInArrow(compute_partial_gram, "entry bigint, product double")
        .groupBy("entry")
        .sum("product")
    )
    flat_indices, totals = sums.toArrow().columns
    gram = np.zeros((width + 1, width + 1))
    gram.flat[flat_indices.to_numpy()] = totals.to_numpy()
    count = int(gram[0, 0])
    mean = gram[0, 1:] / max(count, 1)
    return Moments(count, mean, gram[1:, 1:] - count * np.outer(mean, mean))


def fit_ridge(
    rows: DataFrame, vector: str, label: str, width: int, penalty: float
) -> Column:
    """Fit a ridge regression with an unpenalised intercept and return its prediction column (null for empty input)."""
    count, mean, scatter = compute_moments(
        rows, array_append(vector, col(label)), width + 1
    )
    if not count:
        return lit(None).cast("double")
    coefficients = np.linalg.solve(
        scatter[:-1, :-1] + penalty * np.eye(width), scatter[:-1, -1]
    )
    return dot(vector, coefficients) + float(mean[-1] - mean[:-1] @ coefficients)


def principal_components(
    vectors: Vectors, n_components: int, min_variance: float = 1e-9
) -> DataFrame:
    """Return each key's ``score`` on each leading ``component`` (1-based), with its ``explained`` variance ratio.

    Each component's sign is chosen so that the lowest key with a non-zero score has a positive score.
    """
    count, _, scatter = compute_moments(vectors.rows, "vector", vectors.width)
    variances, eigenvectors = np.linalg.eigh(scatter / max(count - 1, 1))
    top_indices = [
        index
        for index in np.argsort(-variances)[:n_components]
        if variances[index] >= min_variance
    ]
    all_scores = array(
        *(dot("vector", eigenvectors[:, index]) for index in top_indices)
    ).cast("array<double>")
    scores = vectors.rows.select(
        vectors.key, posexplode(all_scores).alias("position", "score")
    )

    nonzero_scores = scores.where(F.abs("score") > 1e-12)
    signs = dict(
        nonzero_scores.groupBy("position")
        .agg(signum(min_by("score", vectors.key)))
        .collect()
    )
    return scores.selectExpr(
        vectors.key,
        "position + 1 as component",
        f"score * {double_array([signs[position] for position in range(len(top_indices))])}[position] as score",
        f"{double_array([variances[index] / variances.sum() for index in top_indices])}[position] as explained",
    )
