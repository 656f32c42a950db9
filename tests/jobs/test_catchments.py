"""Test catchments and weights against JTS, and downstream jobs against SQL over those verified results."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from arealis.plans.statements import load_statement
from tests.support.brute_force import great_circle_metres
from tests.support.datasets import assert_same_rows
from tests.support.shapes import box

RESIDENTS_SQL = "(SELECT geo_id, value AS residents FROM census_facts_2011 WHERE name = 'variable_all_usual_residents')"
LOCATION_JOIN_CONDITION = "(a.city, a.latitude, a.longitude) IS NOT DISTINCT FROM (b.city, b.latitude, b.longitude)"
LOCATIONS_SQL = f"""(
    SELECT *, row_number() OVER (ORDER BY city, latitude, longitude) AS location_id FROM ({load_statement("located_places")})
)"""
VISITS_SQL = f"(SELECT view_id, location_id, sessions FROM traffic_report a JOIN {LOCATIONS_SQL} b ON {LOCATION_JOIN_CONDITION})"
LOCATION_SESSIONS_SQL = f"""(
    SELECT location_id, age_bracket, sessions
    FROM web_sessions a JOIN web_views USING (view_id) JOIN {LOCATIONS_SQL} b ON {LOCATION_JOIN_CONDITION}
    WHERE country = 'United Kingdom' AND year(session_date) IN (2021, 2022) AND view_name = 'All Web Site Data'
)"""


@pytest.fixture(scope="session")
def sites(data):
    """Map each site ID to its coordinates and the locations that share them."""
    locations_by_point = defaultdict(list)
    for row in sorted(
        data.rows("traffic_locations"), key=lambda row: row["location_id"]
    ):
        if None not in (point := (row["longitude"], row["latitude"])):
            locations_by_point[point].append((row["location_id"], row["city"]))
    return {
        locations[0][0]: (point, locations)
        for point, locations in locations_by_point.items()
    }


@pytest.fixture(scope="session")
def pieces(data, jts, sites):
    return jts.overlaps(
        data.cells(
            {key: point for key, (point, _) in sites.items()}, (-20, 40, 20, 70)
        ),
        data.coast,
    )


@pytest.fixture(scope="session")
def labels(jts, sites, pieces):
    return {
        (site, feature): (
            sites[site][1]
            if shape.contains(jts.point(*sites[site][0]))
            else [(None, None)]
        )
        for (site, feature), shape in pieces.items()
    }


@pytest.fixture(scope="session")
def overlap_areas(data, jts, pieces):
    return {
        pair: jts.ground_area(shape)
        for pair, shape in jts.overlaps(data.small_areas, pieces).items()
    }


def weights(overlap_areas, get_labels):
    total_areas, location_areas = Counter(), Counter()
    for (code, piece), area in overlap_areas.items():
        for location_id, city in get_labels(piece):
            total_areas[code] += area
            location_areas[code, location_id, city] += area
    rows = [
        (*key, area / total_areas[key[0]])
        for key, area in location_areas.items()
        if key[1] is not None
    ]
    return pa.table(
        [list(column) for column in zip(*rows)],
        names=["geo_id", "location_id", "city", "area_pct"],
    )


def test_voronoi_cells_tile_padded_bounding_box(data, jts, sites):
    points = np.array([point for point, _ in sites.values()])
    margin = np.ptp(points, axis=0).max()
    bbox = (*(points.min(axis=0) - margin), *(points.max(axis=0) + margin))
    expected = data.cells(dict(zip(sites, points)), bbox)
    rows = data.rows("location_cells")
    assert sorted(row["site_id"] for row in rows) == sorted(sites)
    assert sum(row["area_deg2"] for row in rows) == approx(
        (bbox[2] - bbox[0]) * (bbox[3] - bbox[1]), rel=1e-10
    )
    for row in rows:
        point, locations = sites[row["site_id"]]
        assert (row["longitude"], row["latitude"], row["n_locations"]) == (
            *point,
            len(locations),
        )
        assert row["area_deg2"] == approx(expected[row["site_id"]].getArea(), rel=1e-7)
        jts.assert_same_ground(row["wkt"], expected[row["site_id"]], 1e-10)


def test_catchments_are_clipped_and_then_labelled(data, jts, pieces, labels):
    rows = data.rows("traffic_catchments")
    expected = Counter((*piece, *label) for piece in pieces for label in labels[piece])
    assert (
        Counter(
            (row["site_id"], row["feature_id"], row["location_id"], row["city"])
            for row in rows
        )
        == expected
    )
    for row in rows:
        piece = pieces[row["site_id"], row["feature_id"]]
        jts.assert_same_ground(row["wkt"], piece, 1e-11)
        assert row["area_m2"] == approx(jts.ground_area(piece), rel=1e-7, abs=1e-4)


def test_crosswalk_weights_are_normalised_by_total_overlap_area(
    data, labels, overlap_areas
):
    query = """
        SELECT geo_id, geo_label AS geo_name, location_id, city, area_pct
        FROM weights JOIN area_boundaries ON geo_code = geo_id WHERE geo_id NOT LIKE 'N%'
    """
    expected = data.sql(query, weights=weights(overlap_areas, labels.get))
    assert_same_rows(data.result("area_crosswalk"), expected, atol=1e-8)


def test_all_land_apportionment_preserves_resident_totals(data, sites, overlap_areas):
    query = f"""
        SELECT location_id, city, if(count(residents) = count(*), sum(residents * area_pct), NULL) AS residents
        FROM weights JOIN {RESIDENTS_SQL} USING (geo_id) GROUP BY location_id, city
    """
    expected = data.sql(
        query,
        "census_facts_2011",
        weights=weights(overlap_areas, lambda piece: sites[piece[0]][1]),
    )
    assert_same_rows(
        data.result("catchment_residents_all_land"), expected, rtol=1e-7, atol=1e-6
    )


@pytest.mark.parametrize(
    "job, facts",
    [
        ("catchment_facts", "census_facts_2011"),
        ("catchment_facts_2021", "census_facts_2021"),
    ],
)
def test_facts_are_apportioned_by_crosswalk_weights(data, job, facts):
    query = f"""
        SELECT location_id, city, name, if(count(value) = count(*), sum(value * area_pct), NULL) AS value,
               count(*) - count(f.value) AS n_missing
        FROM area_crosswalk JOIN {facts} f USING (geo_id) GROUP BY location_id, city, name
    """
    expected = data.sql(query, "area_crosswalk", facts)
    assert_same_rows(
        data.result(job),
        expected if job.endswith("2021") else expected.drop_columns("n_missing"),
    )


def test_apportionment_balance_reconciles_resident_totals(data):
    query = f"""
        SELECT geo_id[1] AS country, count(*) AS n_areas, count(*) FILTER (cover < 0.01) AS n_lost,
               count(*) FILTER (cover >= 0.01 AND cover < 0.99) AS n_partial,
               sum(residents) AS residents, sum(residents * cover) AS assigned
        FROM (SELECT geo_id, residents, coalesce(sum(area_pct), 0) AS cover
              FROM {RESIDENTS_SQL} LEFT JOIN area_crosswalk USING (geo_id) WHERE residents IS NOT NULL GROUP BY ALL)
        GROUP BY ALL
    """
    assert_same_rows(
        data.result("apportionment_balance"),
        data.sql(query, "area_crosswalk", "census_facts_2011"),
    )


def test_penetration_is_sessions_per_thousand_residents(data):
    query = f"""
        SELECT location_id, l.city, sessions, value AS residents, 1000 * sessions / nullif(value, 0) AS per_thousand
        FROM traffic_locations l
        NATURAL JOIN (SELECT location_id, sum(sessions)::BIGINT AS sessions FROM {LOCATION_SESSIONS_SQL} GROUP BY ALL)
        LEFT JOIN (FROM catchment_facts WHERE name = 'variable_all_usual_residents') USING (location_id)
    """
    assert_same_rows(
        data.result("catchment_penetration"),
        data.sql(query, "traffic_locations", "catchment_facts"),
    )


def test_sessions_are_allocated_to_areas_by_population(data):
    query = f"""
        SELECT geo_id, sum(part) AS sessions, sum(part) / residents AS per_resident
        FROM (SELECT geo_id, r.residents,
                     sessions * r.residents * area_pct
                         / sum(r.residents * area_pct) OVER (PARTITION BY location_id) AS part
              FROM area_crosswalk JOIN {RESIDENTS_SQL} r USING (geo_id) JOIN catchment_penetration USING (location_id)
              WHERE r.residents > 0)
        GROUP BY geo_id, residents
    """
    expected = data.sql(
        query, "area_crosswalk", "census_facts_2011", "catchment_penetration"
    )
    assert_same_rows(data.result("traffic_by_area"), expected)


def test_audience_rates_are_weighted_by_sessions(data):
    query = f"""
        SELECT view_id, f.name, sum(sessions)::BIGINT AS sessions,
               sum(sessions * f.value / r.value) / sum(sessions) AS rate
        FROM {VISITS_SQL} JOIN catchment_facts f USING (location_id) JOIN catchment_facts r USING (location_id)
        WHERE r.name = 'variable_all_usual_residents' AND f.name <> r.name AND r.value > 0 AND f.value IS NOT NULL
        GROUP BY view_id, f.name HAVING sum(sessions) > 0
    """
    assert_same_rows(
        data.result("view_audience_profile"),
        data.sql(query, "traffic_report", "catchment_facts"),
    )


def test_age_index_compares_traffic_share_with_adult_census_share(data):
    query = f"""
        WITH brackets AS (
            SELECT location_id, replace(replace(name[5:], '_to_', '-'), '_plus', '+') AS age_bracket, value
            FROM catchment_facts WHERE age_bracket IN ('18-24', '25-34', '35-44', '45-54', '55-64', '65+')
        ), counted AS (
            SELECT location_id, age_bracket, value, coalesce(sum(sessions), 0)::BIGINT AS sessions
            FROM brackets LEFT JOIN {LOCATION_SESSIONS_SQL} USING (location_id, age_bracket) GROUP BY ALL
        )
        SELECT location_id, age_bracket, sessions, sessions / nullif(sum(sessions) OVER w, 0) AS traffic_share,
               if(count(value) OVER w = 6, value / nullif(sum(value) OVER w, 0), NULL) AS census_share,
               100 * traffic_share / nullif(census_share, 0) AS age_index
        FROM counted WINDOW w AS (PARTITION BY location_id)
    """
    assert_same_rows(
        data.result("location_age_index"), data.sql(query, "catchment_facts")
    )


def test_segment_mix_allocates_sessions_by_population(data):
    query = f"""
        WITH mix AS (
            SELECT location_id, cluster,
                   sum(residents * area_pct)
                       / sum(sum(residents * area_pct)) OVER (PARTITION BY location_id) AS fraction
            FROM area_crosswalk JOIN area_segmentation USING (geo_id) JOIN {RESIDENTS_SQL} USING (geo_id)
            WHERE cluster IS NOT NULL GROUP BY location_id, cluster
        )
        SELECT *, sessions / sum(sessions) OVER (PARTITION BY view_id) AS share
        FROM (SELECT view_id, cluster, sum(sessions * fraction) AS sessions FROM {VISITS_SQL} NATURAL JOIN mix GROUP BY ALL)
        WHERE sessions > 0
    """
    expected = data.sql(
        query,
        "area_crosswalk",
        "area_segmentation",
        "census_facts_2011",
        "traffic_report",
    )
    assert_same_rows(data.result("view_segment_mix"), expected)


def test_demand_model_matches_ridge_regression_on_training_set(data):
    feature_cols = ["students", "degree", "age_65_plus", "no_car", "owned_outright"]
    wide = data.frame("catchment_facts").pivot(
        index="location_id", columns="name", values="value"
    )
    wide = wide[wide.variable_all_usual_residents >= 1].dropna(subset=feature_cols)
    residents = wide.variable_all_usual_residents
    design = np.column_stack(
        [
            np.ones(len(wide)),
            np.log(residents),
            wide[feature_cols].div(residents, axis=0),
        ]
    )
    actual = np.log1p(
        data.frame("catchment_penetration")
        .set_index("location_id")
        .sessions[wide.index]
        .to_numpy()
    )
    held_out = wide.index % 5 == 0
    penalty_rows = np.sqrt(0.01) * np.eye(7)[1:]
    coefs = np.linalg.lstsq(
        np.vstack([design[~held_out], penalty_rows]),
        np.append(actual[~held_out], np.zeros(6)),
    )[0]
    expected = pa.table(
        {
            "location_id": wide.index,
            "held_out": held_out,
            "actual": actual,
            "predicted": design @ coefs,
        }
    )
    assert_same_rows(data.result("traffic_demand_model"), expected)


def test_grid_population_is_area_weighted(data, jts):
    residents = dict(
        zip(
            *data.sql(f"FROM {RESIDENTS_SQL} WHERE residents > 0", "census_facts_2011")
            .to_pydict()
            .values()
        )
    )
    areas = {
        code: data.boundaries_on_grid[code]
        for code in residents
        if data.layer_of.get(code) == "lsoa"
    }
    corners = (
        np.vstack(
            [ring for rings in data.rings("area_boundaries").values() for ring in rings]
        )
        // 1000
        * 1000
    )
    xs, ys = (range(int(axis.min()), int(axis.max()) + 1, 1000) for axis in corners.T)
    grid_cells = {
        (x, y): jts.polygon(box(x, y, x + 1000, y + 1000)) for x in xs for y in ys
    }
    expected = Counter()
    for (code, cell), overlap in jts.overlaps(areas, grid_cells).items():
        expected[cell] += residents[code] * overlap.getArea() / areas[code].getArea()
    actual = {
        (row["easting"], row["northing"]): row["residents"]
        for row in data.rows("grid_population")
    }
    assert actual == approx(dict(expected), rel=1e-7, abs=1e-7)


def test_region_facts_aggregate_area_facts(data):
    query = """
        SELECT *, value / nullif(max(value) FILTER (name = 'variable_all_usual_residents')
                                 OVER (PARTITION BY region_id), 0) AS rate
        FROM (SELECT region_id, region_name, name, count(*) AS n_areas,
                     if(count(value) = count(*), sum(value), NULL) AS value
              FROM census_facts_2011 LEFT JOIN region_lookup USING (geo_id) GROUP BY region_id, region_name, name)
    """
    assert_same_rows(
        data.result("region_facts"),
        data.sql(query, "census_facts_2011", "region_lookup"),
    )


def test_radius_search_includes_all_areas_within_5_km(data):
    query = f"FROM {RESIDENTS_SQL} JOIN area_centroids ON geo_code = geo_id WHERE layer = 'lsoa'"
    areas = data.sql(query, "census_facts_2011", "area_centroids").to_pandas()
    locations = data.frame("traffic_locations").dropna(subset=["longitude", "latitude"])
    masks = [
        great_circle_metres(lon, lat, areas.longitude, areas.latitude) <= 5000
        for lon, lat in zip(locations.longitude, locations.latitude)
    ]
    expected = locations[["location_id", "city"]].assign(
        n_areas=[mask.sum() for mask in masks],
        residents=[areas.residents[mask].sum(skipna=False) for mask in masks],
    )
    assert_same_rows(
        data.result("residents_within_radius"),
        pa.Table.from_pandas(expected, preserve_index=False),
    )
