"""Test outline computation, polygonisation, subdivision and simplification on degenerate shapes against JTS."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from arealis.kernels.arrays import Edges, Shapes, expand_run_lengths
from arealis.kernels.cutting import subdivide
from arealis.kernels.outline import (
    covered_once,
    covered_twice,
    even_odd,
    merge_fragments,
    compute_outline,
)
from arealis.kernels.rings import polygonise
from arealis.kernels.thinning import simplify_shapes
from tests.support.jts import count_holes, geom_to_rings
from tests.support.shapes import (
    ARROW_GEOM,
    random_ring,
    box,
    close_rings,
    geom,
    text_of,
)

SCALE = 1e7

# The small grid makes shared vertices, collinear overlaps and multi-edge intersections common.
vertex_strategy = st.tuples(st.integers(0, 6), st.integers(0, 6))
rings_strategy = st.lists(
    st.lists(vertex_strategy, min_size=3, max_size=9), min_size=1, max_size=3
)
hypothesis_settings = settings(
    max_examples=100, deadline=None, derandomize=True, database=None
)


def trace_outline(rings):
    return compute_outline(
        Shapes.read(pa.array([geom(rings)], ARROW_GEOM)).edges(SCALE), even_odd
    )


def build_valid_shape(jts, shapes):
    shape = jts.read(text_of(shapes.write()[0].as_py()))
    assert shape.isValid()
    return shape


def assert_covers(jts, edges, expected):
    shape = build_valid_shape(jts, polygonise(edges, 1, SCALE))
    assert jts.symmetric_difference(shape, expected).getArea() < 1e-5


@pytest.mark.parametrize(
    "rings, area, holes_per_polygon",
    [
        ([[(0, 0), (2, 2), (2, 0), (0, 2)]], 2, [0, 0]),
        ([box(0, 0, 10, 10), box(4, 4, 6, 6)], 96, [1]),
        (
            [box(0, 0, 9, 9), box(1, 1, 8, 8), box(2, 2, 7, 7), box(3, 3, 6, 6)],
            48,
            [1, 1],
        ),
        ([[(0, 0), (4, 0), (4, 4), (9, 9), (4, 4), (0, 4)]], 16, [0]),
        ([[(0, 0), (3, 0), (2, 2), (4, 2), (3, 0), (6, 0), (6, 6), (0, 6)]], 34, [1]),
        ([box(0, 0, 4, 4), [(0, 2), (2, 1), (4, 2), (2, 3)]], 12, [0, 0]),
        ([box(0, 0, 1, 1), box(1, 0, 2, 1)], 2, [0]),
        ([box(0, 0, 1, 1), box(0, 0, 1, 1)], 0, []),
        ([[(0, 0), (0, 0), (5, 5)]], 0, []),
        (None, 0, []),
    ],
    ids=[
        "bow tie",
        "hole",
        "nested",
        "spike",
        "self touch",
        "hole splits",
        "neighbours",
        "twice",
        "collapsed",
        "null",
    ],
)
def test_repairs_known_invalid_geometries(jts, rings, area, holes_per_polygon):
    shape = build_valid_shape(jts, polygonise(trace_outline(rings), 1, SCALE))
    assert (shape.getArea(), count_holes(shape)) == (area, holes_per_polygon)


@hypothesis_settings
@given(rings_strategy)
def test_repair_preserves_even_odd_region_and_is_idempotent(jts, rings):
    assert_covers(jts, trace_outline(rings), jts.even_odd(close_rings(rings)))
    repaired = polygonise(trace_outline(rings), 1, SCALE)
    assert (
        polygonise(compute_outline(repaired.edges(SCALE), even_odd), 1, SCALE)
        .write()
        .equals(repaired.write())
    )


@pytest.mark.parametrize("spacing, jitter", [(0, 30), (10**10, 4), (4 * 10**13, 3)])
def test_nearly_coincident_edges_produce_valid_polygons(jts, spacing, jitter):
    rng = np.random.default_rng(0)
    rings = (
        rng.integers(0, 5, (150, 3, 8, 2)) * spacing
        + rng.integers(0, jitter, (150, 3, 8, 2))
    ).tolist()
    edges = compute_outline(
        Shapes.read(pa.array(map(geom, rings), ARROW_GEOM)).edges(1.0), even_odd
    )
    assert all(
        jts.read(text_of(shape)).isValid()
        for shape in polygonise(edges, len(rings), 1.0).write().to_pylist()
    )


@hypothesis_settings
@given(rings_strategy, rings_strategy)
def test_union_and_intersection(jts, left_rings, right_rings):
    merged_edges = Edges.merge(trace_outline(left_rings), trace_outline(right_rings))
    shapes = [jts.even_odd(close_rings(rings)) for rings in (left_rings, right_rings)]
    assert_covers(jts, compute_outline(merged_edges, covered_once), jts.union(shapes))
    assert_covers(
        jts, compute_outline(merged_edges, covered_twice), jts.intersection(*shapes)
    )


@hypothesis_settings
@given(rings_strategy)
def test_union_of_subdivided_pieces_equals_original_shape(jts, rings):
    pieces, source = subdivide(trace_outline(rings), 0, 6)
    assert_covers(
        jts,
        compute_outline(pieces._replace(shape=source[pieces.shape]), covered_once),
        jts.even_odd(close_rings(rings)),
    )


@pytest.mark.parametrize(
    "spacing, jitter", [(10**7, 1), (0, 30), (10**10, 4), (4 * 10**13, 3)]
)
def test_merged_piece_intersections_are_valid_and_match_shape_intersection(
    jts, spacing, jitter
):
    rng, n_pairs = np.random.default_rng(3), 120
    rings = rng.integers(0, 6, (2, n_pairs, 2, 7, 2)) * spacing + rng.integers(
        0, jitter, (2, n_pairs, 2, 7, 2)
    )
    sides = [
        compute_outline(
            Shapes.read(pa.array(map(geom, side_rings), ARROW_GEOM)).edges(1.0),
            even_odd,
        )
        for side_rings in rings.tolist()
    ]
    (left, left_source), (right, right_source) = (
        subdivide(side, 0, 12) for side in sides
    )
    piece_pairs = np.nonzero(left_source[:, None] == right_source)

    def gather_pair_edges(pieces, piece_ids):
        pair_ids, offsets = expand_run_lengths(np.bincount(pieces.shape)[piece_ids])
        return pieces.take(
            np.searchsorted(pieces.shape, piece_ids)[pair_ids] + offsets
        )._replace(shape=pair_ids)

    fragments = compute_outline(
        Edges.merge(*map(gather_pair_edges, (left, right), piece_pairs)), covered_twice
    )
    merged_edges = merge_fragments(
        fragments._replace(shape=left_source[piece_pairs[0]][fragments.shape])
    )
    intersections = (
        polygonise(edges, n_pairs, 1.0)
        for edges in (merged_edges, compute_outline(Edges.merge(*sides), covered_twice))
    )
    for actual, expected in zip(
        *(
            map(jts.read, map(text_of, shapes.write().to_pylist()))
            for shapes in intersections
        )
    ):
        assert actual.isValid() and actual.getArea() == approx(
            expected.getArea(), abs=4 * (6 * spacing + jitter)
        )


def test_subdivide_limits_piece_size_and_preserves_area():
    def compute_area(edges):
        return (np.conj(edges.start) * edges.end).imag.sum() / 2

    original = trace_outline([random_ring(np.random.default_rng(1), 0, 0, 1e4, 500)])
    pieces, _ = subdivide(original, 48, 48)
    assert np.bincount(pieces.shape).max() <= 48
    assert compute_area(pieces) == approx(compute_area(original), rel=1e-9)


@hypothesis_settings
@given(rings_strategy, st.sampled_from([0.3, 1.0, 10.0]))
def test_simplify_preserves_polygons_and_holes(jts, rings, tolerance):
    shapes = polygonise(trace_outline(rings), 1, SCALE)
    before = build_valid_shape(jts, shapes)
    after = build_valid_shape(jts, simplify_shapes(shapes, tolerance, 1e-6))
    assert count_holes(after) == count_holes(before)
    jts.assert_differs_only_near(
        after, before, geom_to_rings(shapes.write()[0].as_py()), 1.02 * tolerance
    )


def test_simplify_keeps_vertex_needed_to_enclose_hole():
    def count_shell_vertices(rings):
        shapes = polygonise(trace_outline(rings), 1, SCALE)
        return simplify_shapes(shapes, 5, 1e-6).ring_sizes[0]

    bulging_shell = [(0, 0), (50, -4), (100, 0), (100, 100), (0, 100)]
    assert (
        count_shell_vertices([bulging_shell]),
        count_shell_vertices([bulging_shell, box(49, -2, 51, -1)]),
    ) == (5, 6)
