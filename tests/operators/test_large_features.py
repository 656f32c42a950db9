"""Test that processing large features tile by tile gives the same results as processing them whole."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pytest import approx

from arealis.operators.spatial import layers
from arealis.operators.spatial.overlay import total_areas
from arealis.operators.spatial.pieces import index_polygons
from tests.support.jts import count_holes
from tests.support.shapes import random_ring, box, close_rings, layer, text_of

RNG = np.random.default_rng(21)
SHAPES = {
    "lakes": [
        random_ring(RNG, 0, 0, 900, 200),
        *(random_ring(RNG, x, 0, 90, 30) for x in (-300, 0, 300)),
    ],
    "scribble": [RNG.uniform(0, 500, (40, 2)).round(1).tolist()],
    "board": [
        box(x, y, x + 1, y + 1)
        for x in range(8)
        for y in range(8)
        if RNG.random() < 0.55
    ],
    "drawn twice": [random_ring(RNG, 0, 0, 50, 40)] * 2,
    "small": [box(0, 0, 1, 1)],
    "none": None,
}


@pytest.mark.parametrize("tile_edges", [12, 45])
def test_results_do_not_depend_on_tile_size(spark, jts, monkeypatch, tile_edges):
    monkeypatch.setattr(layers, "MAX_TASK_VERTICES", 20)
    monkeypatch.setattr(layers, "TILE_EDGES", tile_edges)
    features_df = layer(spark, "name", SHAPES)
    expected = {name: jts.even_odd(close_rings(SHAPES[name])) for name in SHAPES}
    repaired = dict(layers.repair_geometries(features_df).collect())
    assert repaired.keys() == SHAPES.keys()
    for name, geom in repaired.items():
        jts.assert_same_ground(text_of(geom), expected[name], 1e-6)
        assert count_holes(jts.read(text_of(geom))) == count_holes(expected[name])
    expected_areas = {name: geom.getArea() for name, geom in expected.items()}
    assert dict(layers.areas(features_df).collect()) == approx(expected_areas)
    centroids = dict(layers.centroids(features_df).collect())
    assert centroids.keys() == SHAPES.keys()
    for name, geom in expected.items():
        centroid = geom.getCentroid()
        assert centroids[name] == (
            approx((centroid.getX(), centroid.getY()), abs=1e-6)
            if expected_areas[name]
            else None
        )
    indexed_areas = dict(
        total_areas(index_polygons(features_df).rows, "name").collect()
    )
    assert indexed_areas == approx(
        {name: area for name, area in expected_areas.items() if area}
    )


def test_large_feature_is_split_into_small_tiles_across_partitions(spark):
    northings = np.arange(60_000.0)
    coast_df = layer(
        spark,
        "name",
        {
            "coast": [
                [
                    *zip(RNG.uniform(0, 9, len(northings)), northings),
                    (-50, 60_000),
                    (-50, 0),
                ]
            ]
        },
    )
    tiles = (
        layers.tile_large_features(coast_df)
        .select(F.size("edges"), spark_partition_id())
        .collect()
    )
    assert (
        max(size for size, _ in tiles) <= layers.TILE_EDGES
        and len({partition for _, partition in tiles}) >= 4
    )
    assert layers.small_feature_outlines(coast_df).first().edges is None
