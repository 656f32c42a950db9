"""Test the segmentation jobs against NumPy reference results computed from the standardised rates."""

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.support.brute_force import distances, lloyd_kmeans
from tests.support.datasets import assert_same_rows

RESIDENTS = "variable_all_usual_residents"


@pytest.fixture(scope="session")
def z(data):
    if not data.result("standardised_rates").num_rows:
        pytest.skip("no area of these tables has complete facts")
    return (
        data.frame("standardised_rates")
        .pivot(index="geo_id", columns="name", values="z")
        .sort_index()
    )


@pytest.fixture(scope="session")
def fixed_start_cost(data):
    return (data.frame("segments_from_fixed_start").distance ** 2).sum()


def check_clustering(z_scores, clusters, k):
    """Assert that the clustering has converged and return each area's squared distance to its centroid."""
    assert clusters[z_scores.index].drop_duplicates().tolist() == list(range(1, k + 1))
    centroid_distances = distances(
        z_scores.to_numpy(), z_scores.groupby(clusters).mean().to_numpy()
    )
    assert (centroid_distances.argmin(axis=1) + 1).tolist() == clusters[
        z_scores.index
    ].tolist()
    return centroid_distances.min(axis=1) ** 2


def test_fixed_initialisation_matches_lloyd_kmeans(data, z):
    seed_indices = [-(-k * len(z) // 12) - 1 for k in range(1, 13)]
    cluster, distance = lloyd_kmeans(z.to_numpy(), z.to_numpy()[seed_indices])
    expected = pa.table(
        {
            "geo_id": z.index,
            "cluster": (cluster + 1).astype(np.int32),
            "distance": distance,
        }
    )
    assert_same_rows(data.result("segments_from_fixed_start"), expected)


def test_segmentation_converges_to_twelve_clusters(data, z, fixed_start_cost):
    segments = data.frame("area_segmentation").set_index("geo_id")
    assert sorted(segments.index) == sorted(set(data.frame("census_facts_2011").geo_id))
    assert sorted(segments.dropna(how="all").index) == list(z.index)
    assert check_clustering(z, segments.cluster, 12).sum() <= 1.5 * fixed_start_cost
    names = {
        row["cluster_no"]: row["cluster_name"] for row in data.table("segment_styles")
    }
    assert all(
        name == (names.get(cluster) or "")
        for cluster, name in segments.loc[z.index].to_numpy()
    )


def test_sweep_fits_every_cluster_count(data, z, fixed_start_cost):
    costs = {}
    for k, rows in (
        data.frame("segment_count_sweep").set_index("geo_id").sort_index().groupby("k")
    ):
        assert rows.squared_distance.to_numpy() == approx(
            check_clustering(z, rows.cluster, k), abs=1e-9
        )
        costs[k] = rows.squared_distance.sum()
    assert list(costs) == [4, 8, 12, 16, 20]
    assert costs[20] <= costs[8] and costs[12] <= min(costs[4], 1.5 * fixed_start_cost)


def test_profiles_average_rates_per_cluster(data):
    query = f"""
        SELECT cluster, r.name, count(*) AS n_areas, sum(value) AS residents, avg(rate) AS mean_rate, avg(z) AS mean_z
        FROM area_segmentation JOIN standardised_rates r USING (geo_id) JOIN census_facts_2011 f USING (geo_id)
        WHERE f.name = '{RESIDENTS}' GROUP BY ALL
    """
    expected = data.sql(
        query, "area_segmentation", "standardised_rates", "census_facts_2011"
    )
    assert_same_rows(data.result("segment_profiles"), expected)


def test_sizes_count_areas_and_residents_per_cluster(data):
    query = """
        SELECT *, residents / sum(residents) OVER () AS share
        FROM (SELECT DISTINCT cluster, n_areas, residents FROM segment_profiles)
    """
    assert_same_rows(data.result("segment_sizes"), data.sql(query, "segment_profiles"))


def test_2021_segmentation_fits_new_model(data):
    facts = (
        data.frame("census_facts_2021")
        .pivot(index="geo_id", columns="name", values="value")
        .sort_index()
    )
    rates = (
        facts.div(facts[RESIDENTS], axis=0)[facts[RESIDENTS] > 0]
        .dropna()
        .drop(columns=RESIDENTS)
    )
    segments = data.frame("area_segmentation_2021").set_index("geo_id").sort_index()
    assert segments.index.equals(
        facts.index
    ) and segments.cluster.dropna().index.equals(rates.index)
    if len(rates):
        check_clustering(
            ((rates - rates.mean()) / rates.std()).fillna(0),
            segments.cluster,
            min(12, len(rates)),
        )


def test_map_layer_includes_every_gb_boundary(data):
    query = """
        SELECT geo_code AS geo_id, geo_label AS geo_name, cluster, a.cluster_name, colour
        FROM area_boundaries LEFT JOIN area_segmentation a ON geo_code = geo_id
        LEFT JOIN segment_styles ON cluster_no = cluster WHERE layer = 'lsoa' AND geo_code NOT LIKE 'N%'
    """
    assert_same_rows(
        data.result("segment_map_layer"), data.sql(query, "area_segmentation")
    )


def test_2021_is_scored_with_the_2011_model(data, z):
    rates_2011 = data.frame("standardised_rates").pivot(
        index="geo_id", columns="name", values="rate"
    )
    clusters = data.frame("area_segmentation").set_index("geo_id").cluster
    facts_2021 = data.frame("census_facts_2021").pivot(
        index="geo_id", columns="name", values="value"
    )
    rates_2021 = (
        facts_2021.reindex(columns=z.columns)
        .div(facts_2021[RESIDENTS], axis=0)[facts_2021[RESIDENTS] > 0]
        .dropna()
    )
    scaled = (rates_2021 - rates_2011.mean()) / rates_2011.std().where(
        rates_2011.nunique() > 1, np.inf
    )
    centroid_distances = distances(
        scaled.to_numpy(), z.groupby(clusters).mean().to_numpy()
    )
    scores = rates_2021[[]].assign(
        cluster_2021=centroid_distances.argmin(axis=1) + 1,
        distance=centroid_distances.min(axis=1),
    )
    expected = (
        facts_2021[[]]
        .assign(scored=facts_2021.index.isin(rates_2021.index), cluster_2011=clusters)
        .join(scores)
    )
    expected = expected.astype(
        {"cluster_2011": "Int32", "cluster_2021": "Int32"}
    ).reset_index()
    assert_same_rows(
        data.result("segment_scoring_2021"), pa.Table.from_pandas(expected)
    )


def test_similar_areas_have_high_nearest_neighbour_recall(data, z):
    distance_matrix = distances(z.to_numpy(), z.to_numpy())
    actual = data.frame("similar_areas").sort_values(
        ["geo_id", "distance", "similar_id"]
    )
    area_idx = z.index.get_indexer(actual.geo_id)
    similar_idx = z.index.get_indexer(actual.similar_id)
    assert actual.position.tolist() == list(range(1, 11)) * len(z)
    assert (area_idx != similar_idx).all() and not actual.duplicated(
        ["geo_id", "similar_id"]
    ).any()
    assert actual.distance.to_numpy() == approx(
        distance_matrix[area_idx, similar_idx], rel=1e-9
    )
    assert (
        distance_matrix[area_idx, similar_idx]
        <= np.sort(distance_matrix, axis=1)[area_idx, 10]
    ).mean() >= 0.95


def test_principal_components_match_svd(data, z):
    u, singular_values, _ = np.linalg.svd(z.to_numpy(), full_matrices=False)
    actual = (
        data.frame("census_components")
        .pivot(index="geo_id", columns="component")
        .sort_index()
    )
    assert actual.score.columns.tolist() == [1, 2, 3, 4, 5]
    assert actual.score.to_numpy() == approx(
        (u * singular_values * np.sign(u[0]))[:, :5], abs=1e-8
    )
    assert actual.explained.iloc[0].to_numpy() == approx(
        singular_values[:5] ** 2 / (singular_values**2).sum()
    )


def test_approx_rate_quartiles_are_within_rank_error_bound(data):
    rates = data.frame("standardised_rates").groupby("name").rate
    rows = data.rows("approx_rate_quartiles")
    assert sorted(row["name"] for row in rows) == sorted(rates.groups)
    for row in rows:
        values = rates.get_group(row["name"])
        assert (row["n_areas"], row["min_rate"], row["max_rate"]) == approx(
            (len(values), values.min(), values.max())
        )
        for column, fraction in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert (values < row[column] - 1e-12).sum() <= (fraction + 0.001) * len(
                values
            ) + 1
            assert (values <= row[column] + 1e-12).sum() >= (fraction - 0.001) * len(
                values
            ) - 1
