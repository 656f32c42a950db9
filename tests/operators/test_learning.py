"""Test k-means, nearest neighbour search and linear models on synthetic data."""

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from arealis.operators import joins, kmeans, neighbours
from arealis.operators.vectors import Vectors, fit_ridge, principal_components
from tests.support.brute_force import distances


def vectors(spark, matrix, n_partitions=3):
    column = pa.array(np.asarray(matrix, float).tolist(), pa.list_(pa.float64()))
    df = spark.createDataFrame(
        pa.table({"id": np.arange(len(matrix)), "vector": column})
    )
    return Vectors(df.repartition(n_partitions), "id", np.shape(matrix)[1])


def collect_cluster_labels(data, k):
    assigned_df = kmeans.assign_clusters(
        data.rows, kmeans.fit_centres(data, k, seed=42)
    )
    return [row.cluster for row in assigned_df.orderBy("id").collect()]


def test_true_clusters_are_recovered_and_numbered_by_lowest_key(spark, monkeypatch):
    monkeypatch.setattr("arealis.operators.vectors.MIN_PARTITION_ROWS", 50)
    rng = np.random.default_rng(12)
    true_labels = np.arange(360) % 12
    matrix = 100 * np.eye(12)[true_labels] + rng.normal(size=(360, 12))
    assert (
        collect_cluster_labels(vectors(spark, matrix), 12) == (true_labels + 1).tolist()
    )


def test_clusters_do_not_depend_on_partitioning(spark):
    matrix = np.random.default_rng(13).normal(size=(200, 3))
    assert collect_cluster_labels(
        vectors(spark, matrix, 1), 6
    ) == collect_cluster_labels(vectors(spark, matrix, 7), 6)


@pytest.mark.parametrize(
    "values, expected",
    [([0.1, 0.7, 0.1, 0.3, 0.7, 0.1], [1, 2, 1, 3, 2, 1]), ([5], [1]), ([], [])],
)
def test_cluster_count_is_capped_by_distinct_vector_count(spark, values, expected):
    assert (
        collect_cluster_labels(vectors(spark, np.reshape(values, (-1, 1))), 12)
        == expected
    )


def test_fewer_than_k_high_dimensional_vectors_form_singleton_clusters(spark):
    matrix = np.random.default_rng(16).normal(size=(19, 42))
    assert collect_cluster_labels(vectors(spark, matrix), 20) == list(range(1, 20))


def test_empty_cluster_is_reseeded(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "seeded_centres", lambda *_: np.array([[5.5], [100.0], [1000.0]])
    )
    assert collect_cluster_labels(vectors(spark, [[0], [1], [10], [11], [100]]), 3) == [
        1,
        1,
        2,
        2,
        3,
    ]


def test_poor_random_init_falls_back_to_deterministic_init(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "seeded_centres", lambda *_: np.array([[0.0], [1.0], [150.5]])
    )
    assert collect_cluster_labels(
        vectors(spark, [[0], [1], [100], [101], [200], [201]]), 3
    ) == [1, 1, 2, 2, 3, 3]


def test_unguarded_fit_skips_deterministic_init(spark, monkeypatch):
    monkeypatch.delattr(kmeans, "fixed_start")
    assert kmeans.fit_centres(
        vectors(spark, [[0], [1], [10], [11]]), 2, 42, guarded=False
    ).tolist() == [[0.5], [10.5]]


def test_knn_compares_small_fraction_of_all_pairs(spark, monkeypatch):
    pair_counts = []
    original_search = neighbours._search

    def counting_search(queries_df, targets_df, join_key, *args):
        pair_counts.append(
            queries_df.select(join_key)
            .join(targets_df.select(join_key), join_key)
            .count()
        )
        return original_search(queries_df, targets_df, join_key, *args)

    monkeypatch.setattr(neighbours, "_search", counting_search)
    matrix = np.random.default_rng(18).normal(size=(5000, 3))
    actual = neighbours.nearest_neighbours(
        vectors(spark, matrix), 10, recall=0.95
    ).toPandas()
    kth_distance = np.partition(distances(matrix, matrix), 10, axis=1)[:, 10]
    assert (
        len(actual) == 50_000
        and (actual.distance <= kth_distance[actual.id] * (1 + 1e-9)).mean() >= 0.93
    )
    assert sum(pair_counts) < 0.07 * 5000**2


def test_knn_recall_on_unclustered_vectors_with_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 60)
    monkeypatch.setattr(joins, "MAX_BLOCK_ROWS", 50)
    matrix = np.random.default_rng(14).normal(size=(900, 8))
    matrix[::3] = matrix[0]
    actual = neighbours.nearest_neighbours(vectors(spark, matrix), 10).toPandas()
    dist_matrix = distances(matrix, matrix)
    assert (
        actual.groupby("id").neighbour.nunique().tolist() == [10] * 900
        and (actual.id != actual.neighbour).all()
    )
    assert actual.distance.to_numpy() == approx(
        dist_matrix[actual.id, actual.neighbour]
    )
    assert (
        dist_matrix[actual.id, actual.neighbour]
        <= np.sort(dist_matrix, axis=1)[actual.id, 10]
    ).mean() >= 0.95


def test_knn_returns_all_other_vectors_when_fewer_than_k(spark):
    rows = (
        neighbours.nearest_neighbours(vectors(spark, [[0], [1], [-1]]), 10)
        .orderBy("id", "position")
        .collect()
    )
    assert [(row.id, row.neighbour, row.distance) for row in rows] == [
        (0, 1, 1),
        (0, 2, 1),
        (1, 0, 1),
        (1, 2, 2),
        (2, 0, 1),
        (2, 1, 2),
    ]


def test_pca_drops_zero_variance_components(spark):
    rows = (
        principal_components(vectors(spark, [[0, 0], [-3, -4], [3, 4]]), 5)
        .orderBy("id")
        .collect()
    )
    assert np.array(rows) == approx(
        np.array([(0, 1, 0, 1), (1, 1, 5, 1), (2, 1, -5, 1)])
    )


def test_ridge_does_not_penalise_intercept_and_predicts_null_without_training_rows(
    spark,
):
    df = spark.createDataFrame(
        [([-1.0], 99.0), ([1.0], 101.0)], "x array<double>, y double"
    )
    fitted = fit_ridge(df, "x", "y", 1, penalty=2.0)
    unfitted = fit_ridge(df.limit(0), "x", "y", 1, penalty=2.0)
    assert sorted(df.select(fitted, unfitted).collect()) == [
        (99.5, None),
        (100.5, None),
    ]
