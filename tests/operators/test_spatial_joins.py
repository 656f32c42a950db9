"""Compare bounding box joins, point-in-polygon joins, overlays and distance joins with brute-force results."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from arealis.functions.crs import WGS84_SRID, CoordinateSystemError
from arealis.operators.spatial import box_join as box_joins
from arealis.operators.spatial import pieces
from arealis.operators.spatial.containment import join_within
from arealis.operators.spatial.layers import StoredPoints
from arealis.operators.spatial.overlay import (
    intersect,
    intersect_grid,
    total_areas,
    merge_fragments,
)
from arealis.operators.spatial.proximity import join_nearest, join_within_radius
from tests.support.brute_force import distances, great_circle_metres
from tests.support.shapes import random_ring, box, close_rings, layer, points, text_of


def make_indexed_boxes(spark, id_col, bounds):
    column = pa.StructArray.from_arrays(list(bounds.T), ["x0", "y0", "x1", "y1"])
    return box_joins.build_box_index(
        spark.createDataFrame(pa.table({id_col: np.arange(len(bounds)), "box": column}))
    )


@pytest.mark.parametrize(
    "load, joins",
    [
        (500_000, {"BroadcastHashJoin"}),
        (200, {"BroadcastHashJoin", "SortMergeJoin"}),
        (0, {"SortMergeJoin"}),
    ],
)
def test_box_join_returns_each_pair_once_for_any_broadcast_threshold(
    spark, monkeypatch, load, joins
):
    monkeypatch.setattr(box_joins, "MAX_BROADCAST_LOAD", load)
    rng = np.random.default_rng(2)
    min_xy = rng.integers(-64, 64, (2, 300, 2)).astype(float)
    left, right = np.concatenate(
        [min_xy, min_xy + np.floor(2 ** rng.uniform(-2, 7, (2, 300, 2)))], axis=2
    )
    intersects = (
        (left[:, None, :2] <= right[:, 2:]) & (right[:, :2] <= left[:, None, 2:])
    ).all(axis=2)

    pairs_df = box_joins.box_join(
        make_indexed_boxes(spark, "a", left), make_indexed_boxes(spark, "b", right)
    )
    assert sorted(map(list, pairs_df.collect())) == np.argwhere(intersects).tolist()
    plan = pairs_df._jdf.queryExecution().executedPlan().toString()
    assert {
        kind
        for kind in ("BroadcastHashJoin", "SortMergeJoin", "NestedLoop", "Cartesian")
        if kind in plan
    } == joins


def test_box_join_spreads_identical_boxes_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(box_joins, "MAX_BROADCAST_LOAD", 0)
    identical_boxes = np.tile([1.0, 1.0, 2.0, 2.0], (1500, 1))
    pairs_df = box_joins.box_join(
        make_indexed_boxes(spark, "a", identical_boxes),
        make_indexed_boxes(spark, "b", identical_boxes),
    )
    partition_sizes = [
        n
        for _, n in pairs_df.selectExpr("spark_partition_id() as task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 1500**2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_join_within_includes_points_on_tile_seams_and_excludes_points_on_rings(
    spark, jts, monkeypatch
):
    monkeypatch.setattr(pieces, "MAX_WHOLE_EDGES", 0)
    monkeypatch.setattr(pieces, "MAX_PIECE_EDGES", 6)
    shapes = {
        "holed": [box(0, 0, 16, 16), box(4, 4, 8, 8), [(8, 12), (12, 10), (12, 14)]],
        "spiked": [[(10, 0), (20, 0), (20, 8), (14, 2), (20, 8), (10, 8)]],
        "crossed": [[(0, 0), (20, 20), (20, 0), (0, 20)]],
        "collapsed": [[(1, 1), (1, 1), (9, 9)]],
        "null": None,
    }
    coords = [(x, y) for x in range(-1, 22) for y in range(-1, 22)]
    expected = [(len(coords), None)]
    jts_geoms = {
        name: (jts.even_odd(close_rings(rings)), jts.lines(close_rings(rings)))
        for name, rings in shapes.items()
    }
    for point_id, point in enumerate(jts.point(*coord) for coord in coords):
        matches = [
            name
            for name, (geom, rings) in jts_geoms.items()
            if geom.contains(point) and rings.disjoint(point)
        ]
        expected += [(point_id, name) for name in matches or [None]]
    joined_df = join_within(
        points(spark, "id", [*coords, (None, 3)]),
        pieces.index_rings(layer(spark, "name", shapes)),
    )
    assert Counter(joined_df.select("id", "name").collect()) == Counter(expected)


def test_join_within_keeps_duplicate_points(spark):
    point_df = points(spark, "id", [(1, 1)])
    joined_df = join_within(
        point_df.union(point_df),
        pieces.index_polygons(layer(spark, "name", {"a": [box(0, 0, 2, 2)]})),
    )
    assert [row.name for row in joined_df.collect()] == ["a", "a"]


def test_mismatched_or_unsupported_crs_raises(spark):
    bng_index = pieces.index_polygons(layer(spark, "name", {"a": [box(0, 0, 1, 1)]}))
    with pytest.raises(CoordinateSystemError):
        join_within(points(spark, "id", [(0.5, 0.5)], WGS84_SRID), bng_index)
    with pytest.raises(CoordinateSystemError):
        pieces.index_polygons(layer(spark, "name", {"a": [box(0, 0, 1, 1)]}, srid=3857))


def test_overlay_matches_jts_for_polygons_of_very_different_sizes(spark, jts):
    rng = np.random.default_rng(3)
    small = {
        f"s{i}": [random_ring(rng, *rng.uniform(-900, 900, 2), rng.uniform(5, 300), 20)]
        for i in range(60)
    }
    large = {
        "mainland": [
            random_ring(rng, 0, 0, 1000, 400),
            random_ring(rng, 0, 0, 200, 60),
        ],
        "none": None,
    }
    jts_geoms = [
        {name: jts.even_odd(close_rings(rings)) for name, rings in side.items()}
        for side in (small, large)
    ]
    expected = jts.overlaps(*jts_geoms)

    fragments_df = intersect(
        pieces.index_polygons(layer(spark, "a", small)),
        pieces.index_polygons(layer(spark, "b", large)),
    )
    areas = {
        (a, b): area for a, b, area in total_areas(fragments_df, "a", "b").collect()
    }
    assert areas == approx(
        {pair: geom.getArea() for pair, geom in expected.items()}, abs=1e-3
    )
    for row in merge_fragments(fragments_df, "a", "b").collect():
        jts.assert_same_ground(text_of(row.geom), expected.pop((row.a, row.b)), 1e-6)
    assert not expected


def test_overlay_is_empty_for_enclave_and_adjacent_polygon(spark):
    hole = random_ring(np.random.default_rng(4), 130, 70, 500, 300)
    outer_index = pieces.index_polygons(
        layer(spark, "a", {"around": [box(-1000, -1000, 1000, 1000), hole]})
    )
    touching_index = pieces.index_polygons(
        layer(spark, "b", {"enclave": [hole], "beside": [box(1000, 0, 1100, 100)]})
    )
    assert total_areas(intersect(outer_index, touching_index), "a", "b").isEmpty()
    assert merge_fragments(intersect(outer_index, touching_index), "a", "b").isEmpty()


def test_grid_overlay_excludes_cells_that_only_touch_polygon(spark):
    triangle_df = pieces.split_into_fragments(
        layer(spark, "name", {"a": [[(-10, 0), (10, 0), (-10, 20)]]})
    )
    actual = total_areas(
        intersect_grid(triangle_df, 10), "square_x", "square_y"
    ).collect()
    assert sorted(actual) == [(-10, 0, 100), (-10, 10, 50), (0, 0, 50)]


def test_nearest_join_has_no_distance_limit_and_breaks_ties_by_lowest_site(spark):
    rng = np.random.default_rng(5)
    sites = np.vstack(
        [np.unique(rng.integers(0, 20, (60, 2)), axis=0) * 2.0, [(5000, 5000)]]
    )
    coords = np.vstack([rng.integers(-5, 45, (500, 2)), [(4000, 4000), (-9000, 3)]])
    joined_df = join_nearest(
        StoredPoints(points(spark, "id", coords)),
        StoredPoints(points(spark, "site", sites)),
    )
    assert [row.site for row in joined_df.orderBy("id").collect()] == distances(
        coords, sites
    ).argmin(axis=1).tolist()


def test_radius_join_handles_antimeridian_and_pole(spark, monkeypatch):
    monkeypatch.setattr("arealis.operators.joins.MAX_BLOCK_ROWS", 16)
    rng = np.random.default_rng(6)
    centres = np.repeat(
        [(180, 0), (-180, 0), (0, 89.9), (180, 89.9), (-3, 54)], 40, axis=0
    )
    left, right = centres + rng.uniform(-0.1, 0.1, (2, *centres.shape))
    within_radius = great_circle_metres(left[:, :1], left[:, 1:], *right.T) <= 9000
    joined_df = join_within_radius(
        points(spark, "a", left, WGS84_SRID),
        points(spark, "b", right, WGS84_SRID),
        9000,
    )
    assert sorted(map(list, joined_df.collect())) == np.argwhere(within_radius).tolist()
