"""Test postcode boundaries against brute-force Voronoi cells clipped and dissolved with JTS."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.support.brute_force import (
    distance_to_segments,
    distances,
    shoelace_area,
    voronoi_cell,
)
from tests.support.datasets import assert_same_rows
from tests.support.jts import contains_point, parse_wkt_rings


@pytest.fixture(scope="session")
def sectors(data, jts):
    centroids = {
        row["post_sector"]: (row["longitude"], row["latitude"])
        for row in data.rows("sector_centroids")
    }
    cells = data.cells(
        {centroid: centroid for centroid in centroids.values()}, (-20, 40, 20, 70)
    )
    clipped = {
        centroid: shape
        for (centroid, _), shape in jts.overlaps(cells, {"land": data.britain}).items()
    }
    return {
        sector: clipped[centroid]
        for sector, centroid in centroids.items()
        if centroid in clipped
    }


def test_sector_shapes_are_voronoi_cells_clipped_to_land(data, jts, sectors):
    rows = data.rows("postcode_sector_shapes")
    assert sorted(row["post_sector"] for row in rows) == sorted(sectors)
    for row in rows:
        jts.assert_same_ground(row["wkt"], sectors[row["post_sector"]], 1e-11)
        assert row["area_m2"] == approx(
            jts.ground_area(sectors[row["post_sector"]]), rel=1e-7
        )


def test_sector_facts_are_weighted_by_area(data, jts, sectors):
    overlaps = [
        {"geo_id": code, "post_sector": sector, "m2": jts.ground_area(shape)}
        for (code, sector), shape in jts.overlaps(data.small_areas, sectors).items()
    ]
    query = """
        SELECT post_sector, name, if(count(value) = count(*), sum(value * weight), NULL) AS value
        FROM (SELECT *, m2 / sum(m2) OVER (PARTITION BY geo_id) AS weight FROM common)
        JOIN census_facts_2011 USING (geo_id) GROUP BY post_sector, name
    """
    expected = data.sql(
        query, "census_facts_2011", common=pa.Table.from_pylist(overlaps)
    )
    assert_same_rows(data.result("sector_facts"), expected, rtol=1e-6, atol=1e-6)


def test_unit_shapes_are_voronoi_cells_clipped_to_land(data, jts):
    query = """
        SELECT easting, northing, count(DISTINCT postcode) AS n_postcodes FROM postcode_points
        WHERE easting + northing IS NOT NULL AND (easting <> 0 OR northing <> 0) GROUP BY ALL
    """
    assert_same_rows(
        data.result("postcode_unit_shapes").select([0, 1, 2]), data.sql(query)
    )
    rows = {
        (row["easting"], row["northing"]): row
        for row in data.rows("postcode_unit_shapes")
    }
    land = jts.union(data.ground("coastline").values())
    assert sum(row["area_m2"] for row in rows.values()) == approx(
        land.getArea(), rel=1e-9
    )
    assert jts.read(
        f"GEOMETRYCOLLECTION ({', '.join(row['wkt'] for row in rows.values() if row['wkt'])})"
    ).isValid()
    coast = parse_wkt_rings(land.toText())
    positions = np.array(list(rows))
    starts = np.vstack([ring[:-1] for ring in coast])
    ends = np.vstack([ring[1:] for ring in coast])
    for position, row in zip(positions, rows.values()):
        vertices = voronoi_cell(position, positions, (0, 0, 1e6, 1e6))
        cell_radius = distances(np.array(vertices), [position]).max()
        if distance_to_segments(
            position, starts, ends
        ) > cell_radius and contains_point(coast, *position):
            [ring] = parse_wkt_rings(row["wkt"])
            assert (row["area_m2"], shoelace_area(ring)) == approx(
                (shoelace_area(vertices),) * 2, rel=1e-7, abs=1e-5
            )
            assert distances(ring, vertices).min(axis=0).max() < 1e-5
        elif (
            expected := jts.intersection(jts.polygon(vertices).convexHull(), land)
        ).isEmpty():
            assert (row["area_m2"], row["wkt"]) == (0, None)
        else:
            assert row["area_m2"] == approx(expected.getArea(), rel=1e-7, abs=1e-5)
            jts.assert_same_ground(row["wkt"], expected, 1e-6)


def test_districts_are_unions_of_whole_areas(data, jts):
    query = """
        SELECT trim(lsoa11cd) AS geo_id, rtrim(pcd7[:4]) AS district FROM postcode_directory GROUP BY geo_id, district
        QUALIFY row_number() OVER (PARTITION BY geo_id ORDER BY count(DISTINCT pcd7) DESC, district) = 1
    """
    district_areas = defaultdict(list)
    for row in data.sql(query).to_pylist():
        if data.layer_of.get(row["geo_id"]) == "lsoa":
            district_areas[row["district"]].append(
                data.boundaries_on_grid[row["geo_id"]]
            )
    rows = data.rows("postcode_district_shapes")
    assert {row["post_district"]: row["n_areas"] for row in rows} == {
        key: len(areas) for key, areas in district_areas.items()
    }
    for row in rows:
        expected = jts.union_on_grid(district_areas[row["post_district"]])
        assert (row["area_m2"], row["perimeter_m"]) == approx(
            (expected.getArea(), expected.getLength()), rel=1e-8
        )
        if expected.isEmpty():
            assert row["wkt"] is None
        else:
            jts.assert_same_ground(row["wkt"], expected, 1e-6)
