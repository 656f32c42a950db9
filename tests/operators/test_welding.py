"""Test that distributed and single-task fragment merging produce identical geometries, vertex for vertex."""

import numpy as np
import pytest

from arealis.functions.crs import WGS84_SRID, BNG_SRID, get_srid
from arealis.operators.spatial import dissolve, layers, lines, welding
from arealis.operators.spatial.pieces import split_into_fragments
from tests.support.jts import count_holes
from tests.support.shapes import random_ring, box, close_rings, layer, text_of

RNG = np.random.default_rng(31)
GRID_SQUARES = [
    box(x, y, x + 1, y + 1)
    for x in range(-7, 7)
    for y in range(-7, 7)
    if RNG.random() < 0.68
]
SHAPES = {
    "lakes": [
        random_ring(RNG, 0, 0, 80, 200),
        *(random_ring(RNG, x, 0, 9, 30) for x in (-30, 0, 30)),
    ],
    "a pond on an island in a lake": [
        random_ring(RNG, 0, 0, radius, 40) for radius in (80, 40, 20, 10)
    ],
    "scribble": [RNG.uniform(0, 50, (40, 2)).round(1).tolist()],
    "board": GRID_SQUARES,
    "all meet at one corner": [
        box(0, 0, 9, 9),
        [(0, 0), (4, 2), (2, 4)],
        box(-3, -3, 0, 0),
    ],
    None: [random_ring(RNG, 0, 0, 80, 100)],
    "small": [box(0, 0, 1, 1)],
    "none": None,
}


@pytest.fixture
def spread_shapes(monkeypatch):
    """Lower the size thresholds and return a list that records the number of shapes in each distributed merge."""
    shape_counts = []
    original_merge = welding._weld_across_tasks

    def counting_merge(fragments_df):
        shape_counts.append(fragments_df.select("shape_no").distinct().count())
        return original_merge(fragments_df)

    monkeypatch.setattr(welding, "_weld_across_tasks", counting_merge)
    monkeypatch.setattr(welding, "MAX_WELD_EDGES", 8)
    monkeypatch.setattr(lines, "MAX_BLOCK_SEGMENTS", 150)
    return shape_counts


@pytest.mark.parametrize("srid", [BNG_SRID, WGS84_SRID])
def test_distributed_merge_matches_single_task_for_holes_islands_and_touching_rings(
    spark, spread_shapes, srid
):
    fragments_df = split_into_fragments(layer(spark, "name", SHAPES, srid))
    merged_df = welding.weld_any_size(fragments_df, "name")
    assert spread_shapes == [6] and get_srid(merged_df) == srid
    assert dict(merged_df.collect()) == dict(
        welding.weld_in_one_task(fragments_df, "name").collect()
    )


def test_repair_preserves_every_feature_and_its_footprint(
    spark, jts, monkeypatch, spread_shapes
):
    monkeypatch.setattr(layers, "MAX_TASK_VERTICES", 20)
    monkeypatch.setattr(layers, "TILE_EDGES", 30)
    shapes = SHAPES | {"drawn twice": SHAPES[None] * 2}
    repaired = dict(layers.repair_geometries(layer(spark, "name", shapes)).collect())
    assert spread_shapes == [5] and repaired.keys() == shapes.keys()
    for name, geom in repaired.items():
        expected = jts.even_odd(close_rings(shapes[name]))
        jts.assert_same_ground(text_of(geom), expected, 1e-6)
        assert count_holes(jts.read(text_of(geom))) == count_holes(expected)


def test_dissolve_without_keys_returns_single_geometry(
    spark, jts, monkeypatch, spread_shapes
):
    monkeypatch.setattr(dissolve, "MAX_TILE_EDGES", 150)
    [row] = dissolve.dissolve(
        layer(spark, "id", {str(i): [square] for i, square in enumerate(GRID_SQUARES)})
    ).collect()
    expected = jts.even_odd(close_rings(GRID_SQUARES))
    assert spread_shapes == [1] and row.area_m2 == pytest.approx(len(GRID_SQUARES))
    jts.assert_same_ground(text_of(row.geom), expected, 1e-6)
    assert count_holes(jts.read(text_of(row.geom))) == count_holes(expected)


def test_merge_is_empty_without_fragments(spark):
    assert welding.weld_any_size(
        split_into_fragments(layer(spark, "name", {"none": None})), "name"
    ).isEmpty()
