"""Compare dissolve with JTS unions, using tiles small enough to split every geometry."""

import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from arealis.functions.crs import WGS84_SRID
from arealis.operators.spatial import dissolve
from tests.support.jts import count_holes, parse_wkt_rings
from tests.support.shapes import random_ring, box, close_rings, layer, text_of

RNG = np.random.default_rng(9)
# The squares' edges lie on tile boundaries; the random polygons cross them at arbitrary points.
GRID_OFFSETS = range(0, 1600, 100)
SQUARES = [
    [box(x, y, x + 100, y + 100)]
    for x in GRID_OFFSETS
    for y in GRID_OFFSETS
    if RNG.random() < 0.6
]
RANDOM_POLYGONS = [
    [random_ring(RNG, *RNG.uniform(0, 1500, 2), RNG.uniform(20, 250), 30)]
    for _ in range(40)
]
DUPLICATE_SHAPES = [[box(0, 0, 10, 10)]] * 300 + [None, []]


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr(dissolve, "MAX_TILE_EDGES", 150)


def reference_union(jts, shapes):
    return jts.union(jts.even_odd(close_rings(rings)) for rings in shapes)


def test_dissolves_by_key_without_tile_seams(spark, jts):
    groups = {
        "squares": SQUARES,
        "blobs": RANDOM_POLYGONS,
        "copies": DUPLICATE_SHAPES,
        "small": RANDOM_POLYGONS[:2],
        "nothing": [None],
    }
    shapes_df = layer(
        spark,
        "id",
        {f"{key} {i}": rings for key in groups for i, rings in enumerate(groups[key])},
    )
    rows = dissolve.dissolve(
        shapes_df.withColumn("key", substring_index("id", " ", 1)), "key"
    ).collect()
    assert sorted(row.key for row in rows) == ["blobs", "copies", "small", "squares"]
    for row in rows:
        expected = reference_union(jts, groups[row.key])
        jts.assert_same_ground(text_of(row.geom), expected, 1e-6)
        assert count_holes(jts.read(text_of(row.geom))) == count_holes(expected)


@pytest.mark.parametrize("shapes", [SQUARES, RANDOM_POLYGONS], ids=["squares", "blobs"])
def test_simplified_polygons_are_stitched_across_tiles(spark, jts, shapes):
    rows = dissolve.dissolve_to_polygons(
        layer(spark, "id", {str(i): s for i, s in enumerate(shapes)}), 40
    ).collect()
    actual = jts.read(text_of([polygon for row in rows for polygon in row.geom]))
    expected = reference_union(jts, shapes)
    assert all(len(row.geom) == 1 for row in rows)
    assert actual.isValid() and count_holes(actual) == count_holes(expected)
    assert actual.getNumPoints() < expected.getNumPoints()
    jts.assert_differs_only_near(
        actual, expected, parse_wkt_rings(expected.toText()), 40.5
    )


@pytest.mark.parametrize("n_edges", [48_000, 52_000, 200_000])
def test_densified_polygon_simplifies_to_corners_regardless_of_edge_count(
    spark, monkeypatch, n_edges
):
    monkeypatch.undo()
    corners = np.array([(0, 50), (3, 50.5), (2.5, 54), (0.2, 53)])
    sides = [
        np.linspace(a, b, n_edges // 4, endpoint=False)
        for a, b in zip(corners, np.roll(corners, -1, axis=0))
    ]
    island_df = layer(spark, "id", {"island": [np.vstack(sides).tolist()]}, WGS84_SRID)
    [[[[ring]]]] = dissolve.dissolve_to_polygons(island_df, 0.001).collect()
    assert np.array(ring) == pytest.approx(np.vstack([corners, corners[:1]]))


def test_simplification_keeps_islet_in_shallow_bay_separate(spark, jts):
    shoreline = [(x, 1000 - 30 * np.sin(np.pi * x / 1000)) for x in range(1000, -1, -2)]
    land_df = layer(
        spark,
        "id",
        {
            "mainland": [[(0, 0), (1000, 0), *shoreline]],
            "islet": [box(490, 980, 510, 990)],
        },
    )
    rows = dissolve.dissolve_to_polygons(land_df, 40).collect()
    actual = jts.read(text_of([row.geom[0] for row in rows]))
    assert (
        actual.isValid()
        and actual.getNumGeometries() == 2
        and actual.getNumPoints() <= 11
    )
