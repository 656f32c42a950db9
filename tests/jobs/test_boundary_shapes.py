"""Test the boundary jobs against reference geometries computed individually with JTS."""

from collections import Counter

import pytest
from pytest import approx

from tests.support.jts import parts, count_holes, parse_wkt_rings


def test_exploded_polygons_match_source_rings(data):
    expected = {
        (row["geo_code"], polygon_no): [
            [[v["x"], v["y"]] for v in ring] for ring in polygon
        ]
        for row in data.table("area_boundaries")
        for polygon_no, polygon in enumerate(row["geom"] or [], 1)
    }
    rows = data.rows("boundary_polygons")
    assert len(rows) == len(expected)
    for row in rows:
        rings = expected[row["geo_code"], row["polygon_no"]]
        xs, ys = zip(*(vertex for ring in rings for vertex in ring))
        assert (
            row["wkt"].startswith("POLYGON ((")
            and [ring.tolist() for ring in parse_wkt_rings(row["wkt"])] == rings
        )
        assert (row["n_holes"], row["n_vertices"]) == (len(rings) - 1, len(xs))
        assert (row["min_x"], row["min_y"], row["max_x"], row["max_y"]) == (
            min(xs),
            min(ys),
            max(xs),
            max(ys),
        )


def test_repair_preserves_covered_area(data, jts):
    rows = data.rows("boundary_repair")
    assert sorted(row["geo_code"] for row in rows) == sorted(data.boundaries_on_grid)
    for row in rows:
        expected = data.boundaries_on_grid[row["geo_code"]]
        assert row["area_m2"] == approx(expected.getArea(), rel=1e-8)
        assert row["n_polygons"] == sum(
            polygon.getArea() >= 1 for polygon in parts(expected)
        )
        if expected.isEmpty():
            assert row["wkt"] is None
        else:
            jts.assert_same_ground(row["wkt"], expected, 1e-6)


def test_centroids_are_weighted_by_area(data):
    rows = data.rows("area_centroids")
    assert {row["geo_code"]: row["layer"] for row in rows} == data.layer_of
    for row in rows:
        centroid = data.boundaries[row["geo_code"]].getCentroid()
        expected = (
            (None, None)
            if centroid.isEmpty()
            else approx((centroid.getX(), centroid.getY()), abs=1e-9)
        )
        assert (row["longitude"], row["latitude"]) == expected


def test_land_areas_are_measured_on_the_ellipsoid(data, jts):
    areas = {
        key: jts.ground_area(shape)
        for key, shape in data.ground("country_shapes").items()
    }
    totals = Counter()
    for row in data.table("country_shapes"):
        totals[row["name_1"]] += areas[row["feature_id"]]
    rows = data.rows("country_land_areas")
    assert {row["feature_id"]: row["area_m2"] for row in rows} == approx(
        areas, rel=1e-8
    )
    for row in rows:
        total = totals[row["name_1"]]
        assert row["share"] == (approx(row["area_m2"] / total) if total else None)


@pytest.mark.parametrize(
    "layer, tolerance",
    [("lsoa", 0.0005), ("msoa", 0.0005), ("lad", None), ("coastline", None)],
)
def test_prepared_layers_are_valid_and_within_tolerance_of_source(
    data, jts, layer, tolerance
):
    if layer == "coastline":
        source = {str(key): shape for key, shape in data.coast.items()}
    else:
        codes = [
            code
            for code in data.boundaries
            if data.layer_of[code] == layer and not code.startswith("N")
        ]
        source = {code: data.boundaries[code] for code in codes}
    wkts = {
        row["geo_id"]: row["wkt"]
        for row in data.rows("boundary_layers")
        if row["layer"] == layer
    }
    assert {code: wkt is None for code, wkt in wkts.items()} == {
        code: source[code].isEmpty() for code in source
    }

    rings = data.rings("area_boundaries", in_degrees=True)
    n_vertices = 0
    n_reference_vertices = 0
    for code, wkt in wkts.items():
        if wkt and tolerance:
            shape = jts.read(wkt)
            assert shape.isValid() and count_holes(shape) == count_holes(source[code])
            jts.assert_differs_only_near(
                shape, source[code], rings[code], tolerance * 1.01
            )
            n_vertices += shape.getNumPoints()
            n_reference_vertices += jts.douglas_peucker_vertices(rings[code], tolerance)
        elif wkt:
            jts.assert_same_ground(wkt, source[code], 1e-11)
    assert n_vertices <= 1.2 * n_reference_vertices


def test_national_outline_preserves_islands_and_holes(data, jts):
    polygons = [
        row["wkt"].removeprefix("POLYGON ") for row in data.rows("national_outline")
    ]
    outline = jts.read(f"MULTIPOLYGON ({', '.join(polygons)})")
    rings = parse_wkt_rings(data.britain.toText())
    assert outline.isValid() and count_holes(outline) == count_holes(data.britain)
    jts.assert_differs_only_near(outline, data.britain, rings, 0.00101)
    assert outline.getNumPoints() <= 1.2 * jts.douglas_peucker_vertices(rings, 0.001)


def test_overlap_audit_finds_all_overlapping_pairs(data, jts):
    expected = {}
    for layer in set(data.layer_of.values()):
        shapes = {
            code: shape
            for code, shape in data.boundaries_on_grid.items()
            if data.layer_of[code] == layer
        }
        areas = {
            pair: overlap.getArea()
            for pair, overlap in jts.overlaps(shapes, shapes).items()
        }
        expected |= {
            (layer, a, b): area for (a, b), area in areas.items() if a < b and area > 1
        }
    actual = {
        (r["layer"], r["geo_id"], r["other_id"]): r["overlap_m2"]
        for r in data.rows("boundary_overlap_audit")
    }
    assert actual == approx(expected, rel=1e-6)


def test_region_lookup_assigns_regions_by_centroid_containment(data):
    names = {
        row["region_id"]: (row["region_name"], row["macro_name"])
        for row in data.table("tv_regions")
    }
    regions, expected = data.ground("tv_regions"), []
    for code, shape in data.british_areas.items():
        centroid = shape.getCentroid()
        matches = [
            (code, key, *names[key])
            for key, region in regions.items()
            if region.contains(centroid)
        ]
        expected += matches or [(code, None, None, None)]
    assert Counter(
        tuple(row.values()) for row in data.rows("region_lookup")
    ) == Counter(expected)


def test_area_region_overlay_matches_jts_intersections(data, jts):
    expected = jts.overlaps(data.british_areas, data.ground("tv_regions"))
    rows = data.rows("area_region_overlay")
    assert sorted((row["geo_id"], row["region_id"]) for row in rows) == sorted(expected)
    for row in rows:
        overlap = expected[row["geo_id"], row["region_id"]]
        jts.assert_same_ground(row["wkt"], overlap, 1e-11)
        assert row["area_m2"] == approx(jts.ground_area(overlap), rel=1e-7, abs=1e-4)
        assert row["share"] == approx(
            row["area_m2"] / jts.ground_area(data.boundaries[row["geo_id"]]), rel=1e-7
        )


def test_regions_are_clipped_to_each_coastline_feature(data, jts):
    expected = jts.overlaps(data.ground("tv_regions"), data.coast)
    rows = data.rows("regions_on_land")
    assert sorted((row["region_id"], row["feature_id"]) for row in rows) == sorted(
        expected
    )
    for row in rows:
        overlap = expected[row["region_id"], row["feature_id"]]
        jts.assert_same_ground(row["wkt"], overlap, 1e-11)
        assert row["area_m2"] == approx(jts.ground_area(overlap), rel=1e-7, abs=1e-4)
