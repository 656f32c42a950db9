"""Deterministic k-means on top of MLlib, with reseeding of empty clusters."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, spark_partition_id, struct

from arealis.operators.ranking import number_rows
from arealis.operators.vectors import Vectors, as_matrix
from arealis.runtime import run_concurrently

MAX_ITERATIONS = 1000
MAX_COST_RATIO = 1.5
# Each task sends the driver one sum per cluster per iteration. Tasks stream their vectors, so their size is not limited.
MAX_STEP_TASKS = 4_000

# A centre shift below this is floating-point noise: the cluster assignments have not changed.
_CONVERGENCE_TOLERANCE = 1e-12
# Well above the rounding error of a dot product, relative to the squared norms of its vectors.
_TIE_TOLERANCE = 1e-9


def fit_centres(
    vectors: Vectors, k: int, seed: int, guarded: bool = True
) -> np.ndarray:
    """Fit ``k`` centres, ordered by each cluster's minimum key. Fewer are returned only with fewer distinct vectors.

    Initialisation is random and seeded. If ``guarded``, a fit from the deterministic initialisation runs concurrently
    and is used instead when the seeded fit costs more than ``MAX_COST_RATIO`` times as much.
    """

    def fit_seeded() -> tuple[np.ndarray, float]:
        return _reseed_empty_clusters(
            vectors, seeded_centres(vectors, k, seed, MAX_ITERATIONS, "k-means||"), k
        )

    if not guarded:
        return fit_seeded()[0]
    (seeded, seeded_cost), (fixed, fixed_cost) = run_concurrently(
        vectors.rows.sparkSession,
        fit_seeded,
        lambda: refine_centres(vectors, fixed_start(vectors, k)),
    )
    return (
        seeded
        if seeded_cost <= MAX_COST_RATIO * fixed_cost
        else _reseed_empty_clusters(vectors, fixed, k)[0]
    )


def fixed_start(vectors: Vectors, k: int) -> np.ndarray:
    """Return deterministic initial centres: vectors evenly spaced in key order."""
    ranks = [-(-i * vectors.count // k) for i in range(1, k + 1) if vectors.count]
    ranked = number_rows(
        vectors.rows.select(vectors.key, "vector"), [vectors.key], "rank"
    )
    vectors_by_rank = dict(
        ranked.where(col("rank").isin(ranks)).select("rank", "vector").collect()
    )
    return np.array([vectors_by_rank[rank] for rank in ranks]).reshape(
        len(ranks), vectors.width
    )


def seeded_centres(
    vectors: Vectors, k: int, seed: int, max_iterations: int, start: str
) -> np.ndarray:
    """Fit at most ``k`` centres from a seeded random initialisation. ``start`` is MLlib's ``initMode``."""
    if min(k, vectors.count) < 2 or not vectors.width:
        initial = [row.vector for row in vectors.rows.orderBy(vectors.key).take(1)]
        return refine_centres(
            vectors, np.array(initial).reshape(len(initial), vectors.width)
        )[0]
    features = vectors.in_fixed_order().select(
        array_to_vector("vector").alias("features")
    )
    # MLlib picks the block solver for high-dimensional vectors, and it fails with fewer than k distinct vectors.
    kmeans = KMeans(
        k=k,
        seed=seed,
        maxIter=max_iterations,
        tol=_CONVERGENCE_TOLERANCE,
        initMode=start,
        solver="row",
    )
    return np.array(kmeans.fit(features).clusterCenters())


def refine_centres(
    vectors: Vectors, centres: np.ndarray, max_iterations: int = MAX_ITERATIONS
) -> tuple[np.ndarray, float]:
    """Run Lloyd's algorithm from ``centres`` to convergence. Return the centres and the sum of squared distances.

    An empty cluster keeps its centre. Vectors are cached as packed matrices to avoid converting them on every
    iteration. Each task computes per-cluster sums for several partitions. The partial sums are added in partition
    order, so the result does not depend on the number of tasks or the order in which they finish.
    """
    rows = vectors.in_fixed_order().select("vector").coalesce(MAX_STEP_TASKS)
    width = vectors.width
    cost = 0.0

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "part": batch["part"][:1],
                    "matrix": [as_matrix(batch["vector"], width).tobytes()],
                }
            )

    def sum_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for partition_id, matrix in zip(batch["part"].to_pylist(), batch["matrix"]):
                totals[partition_id] += cluster_totals(
                    np.frombuffer(matrix.as_buffer()).reshape(-1, width), centres
                )
        for partition_id, partial_sums in totals.items():
            yield pa.record_batch(
                {
                    "part": np.full(partial_sums.size, partition_id),
                    "total": partial_sums.ravel(),
                }
            )

    rows = (
        rows.withColumn("part", spark_partition_id())
        .mapInArrow(pack_batches, "part int, matrix binary")
        .persist()
    )
    coalesced = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    try:
        for _ in range(max_iterations if centres.size else 0):
            sums = (
                coalesced.mapInArrow(sum_partitions, "part bigint, total double")
                .toArrow()
                .sort_by("part")["total"]
                .to_numpy()
            )
            totals, previous = (
                sums.reshape(-1, len(centres), width + 2).sum(axis=0),
                centres,
            )
            centres, cost = _update_centres(totals, previous), totals[:, -1].sum()
            if np.abs(centres - previous).max() <= _CONVERGENCE_TOLERANCE:
                break
    finally:
        rows.unpersist()
    return centres, cost


def run_lloyd(
    matrix: np.ndarray, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm on an in-memory matrix of vectors."""
    for _ in range(max_iterations):
        centres, previous = (
            _update_centres(cluster_totals(matrix, centres), centres),
            centres,
        )
        if np.array_equal(centres, previous):
            break
    return centres


def cluster_totals(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the vector sum, member count and sum of squared distances for each cluster."""
    labels, distances = nearest_centres(matrix, centres)
    return np.column_stack(
        [
            np.bincount(labels, weights, len(centres))
            for weights in (*matrix.T, None, distances)
        ]
    )


def nearest_centres(
    matrix: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centre and the squared distance to it. Ties go to the lowest index.

    One matrix product assigns most vectors. Where rounding error could change the result, distances are recomputed
    directly.
    """
    squared_norms = np.square(centres).sum(axis=1)
    scores = squared_norms[:, None] - 2 * centres @ matrix.T
    labels = scores.argmin(axis=0)
    margin = _TIE_TOLERANCE * (
        np.einsum("ij,ij->i", matrix, matrix) + squared_norms.max()
    )
    near_ties = np.flatnonzero((scores <= scores.min(axis=0) + margin).sum(axis=0) != 1)
    labels[near_ties] = np.argmin(
        [np.square(matrix[near_ties] - centre).sum(axis=1) for centre in centres],
        axis=0,
    )
    return labels.astype(np.int32), np.square(matrix - centres[labels]).sum(axis=1)


def assign_clusters(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the 1-based index of the nearest centre as ``cluster``, and the ``squared_distance`` to it.

    Ties go to the lowest index. Both columns are null where ``vector`` is null.
    """
    return rows.withColumn("nearest", _nearest_centre(centres)).select(
        *rows.columns, "nearest.*"
    )


def _update_centres(totals: np.ndarray, centres: np.ndarray) -> np.ndarray:
    counts = totals[:, -2:-1]
    return np.where(counts > 0, totals[:, :-2] / np.maximum(counts, 1), centres)


def _reseed_empty_clusters(
    vectors: Vectors, centres: np.ndarray, k: int
) -> tuple[np.ndarray, float]:
    """Reseed empty clusters. Return the centres, ordered by minimum key, and the sum of squared distances."""
    centres, candidates, cost = _evaluate_clusters(vectors, centres)
    for _ in range(k):
        if len(centres) == k or not candidates:
            break
        centres, candidates, cost = _evaluate_clusters(
            vectors, refine_centres(vectors, np.vstack([centres, candidates])[:k])[0]
        )
    return centres, cost


def _evaluate_clusters(
    vectors: Vectors, centres: np.ndarray
) -> tuple[np.ndarray, list[list[float]], float]:
    """Return non-empty clusters' centres by minimum key, their farthest members as reseed candidates, and the cost."""
    farthest = F.max(struct("squared_distance", "vector")).alias("farthest")
    clusters = (
        assign_clusters(vectors.rows, centres)
        .groupBy("cluster")
        .agg(
            F.min(vectors.key).alias("lowest"),
            farthest,
            F.sum("squared_distance").alias("cost"),
        )
        .orderBy("lowest")
        .take(len(centres))
    )
    outliers = sorted((cluster.farthest for cluster in clusters), reverse=True)
    candidates = [
        outlier.vector
        for outlier in outliers
        if outlier.squared_distance > _CONVERGENCE_TOLERANCE**2
    ]
    return (
        centres[[cluster.cluster - 1 for cluster in clusters]],
        candidates,
        sum(cluster.cost for cluster in clusters),
    )


def _nearest_centre(centres: np.ndarray) -> Column:
    result_type = "struct<cluster:int,squared_distance:double>"
    if not len(centres):
        return lit(None).cast(result_type)

    @arrow_udf(result_type)
    def nearest_centre(column: pa.Array) -> pa.Array:
        is_valid = column.is_valid().to_numpy(zero_copy_only=False)
        labels = np.zeros(len(column), np.int32)
        distances = np.zeros(len(column))
        labels[is_valid], distances[is_valid] = nearest_centres(
            as_matrix(column.drop_null(), centres.shape[1]), centres
        )
        fields = [labels + 1, distances]
        return pa.StructArray.from_arrays(
            fields, ["cluster", "squared_distance"], mask=column.is_null()
        )

    return nearest_centre.asNondeterministic()("vector")
