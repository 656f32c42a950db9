"""Test list ranking and distributed line merging."""

import numpy as np
import pyarrow as pa

from arealis.operators.list_ranking import rank_lists
from arealis.operators.spatial import lines
from arealis.operators.spatial.layers import repair_geometries
from tests.support.brute_force import merge_segments
from tests.support.datasets import assert_rows
from tests.support.shapes import layer


def collect_merged_lines(spark, segments):
    table = pa.Table.from_pylist(
        [
            dict(zip(["kind", "x0", "y0", "x1", "y1"], [k, *a, *b]))
            for k, a, b in segments
        ]
    )
    rows = lines.link_segments(spark.createDataFrame(table)).toArrow().to_pylist()
    return sorted(
        (row["kind"], [(point["x"], point["y"]) for point in row["line"]])
        for row in rows
    )


def test_rank_lists_returns_distance_to_tail_or_cycle_minimum(spark):
    nodes = iter(np.random.default_rng(24).permutation(200).tolist())
    edges = []
    expected = []
    for size in (1, 2, 3, 16, 17, 37):
        path, cycle = ([next(nodes) for _ in range(size)] for _ in range(2))
        edges += [*zip(path, [*path[1:], None]), *zip(cycle, [*cycle[1:], cycle[0]])]
        expected += [(node, path[-1], size - 1 - i) for i, node in enumerate(path)]
        expected += [
            (node, min(cycle), (cycle.index(min(cycle)) - i) % size)
            for i, node in enumerate(cycle)
        ]
    assert_rows(
        rank_lists(spark.createDataFrame(edges, "node long, successor long")), expected
    )


def test_merged_lines_match_brute_force_on_random_grid(spark, monkeypatch):
    monkeypatch.setattr(lines, "MAX_BLOCK_SEGMENTS", 90)
    rng = np.random.default_rng(25)
    grid = [
        ((x, y), (x + dx, y + 1 - dx))
        for x in np.arange(30.0)
        for y in np.arange(30.0)
        for dx in (0, 1)
    ]
    segments = [
        ("ab"[rng.integers(2)], *pair[:: rng.choice([1, -1])])
        for pair in grid
        if rng.random() < 0.9
    ]
    outer_ring = [(-1.0, -1.0), (15.0, -2.0), (40.0, -1.0), (40.0, 40.0), (-1.0, 40.0)]
    segments += [
        (kind, outer_ring[i - 1], outer_ring[i])
        for kind in ("ring", "loop")
        for i in range(5)
    ]
    segments += [("loop", outer_ring[3], (50.0, 50.0))]
    expected = merge_segments(segments)
    assert (
        "ring",
        min([*outer_ring, outer_ring[0]], [outer_ring[0], *outer_ring[::-1]]),
    ) in expected
    assert collect_merged_lines(spark, segments) == expected


def test_long_ring_merged_in_small_blocks_matches_repaired_geometry(spark, monkeypatch):
    monkeypatch.setattr(lines, "MAX_BLOCK_SEGMENTS", 2_000)
    angles = np.linspace(0, 2 * np.pi, 40_000, endpoint=False)
    coast = [
        (z.real, z.imag)
        for z in ((1e5 + 3e3 * np.sin(90 * angles)) * np.exp(1j * angles))
        .round()
        .tolist()
    ]
    [[ring]] = repair_geometries(layer(spark, "name", {"island": [coast]})).first().geom
    [(_, line)] = collect_merged_lines(
        spark, [("coast", coast[i - 1], coast[i]) for i in range(len(coast))]
    )
    assert line in ([*map(tuple, ring)], [*map(tuple, ring[::-1])])
