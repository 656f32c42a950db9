"""Compare Voronoi cells with brute-force results, using blocks small enough to exercise every code path."""

import numpy as np
import pytest
from pytest import approx

from arealis.functions.geometry import Box
from arealis.operators.spatial import voronoi
from arealis.operators.spatial.layers import StoredPoints
from tests.support.brute_force import shoelace_area, voronoi_cell
from tests.support.shapes import points

BOUNDING_BOX = Box(0.0, 0.0, 1000.0, 1000.0)
RNG = np.random.default_rng(8)
ANGLES = np.linspace(0, 2 * np.pi, 90, endpoint=False)


@pytest.mark.parametrize(
    "sites, block",
    [
        ([(2, 2)], 100),
        ([(200, 200), (800, 200), (500, 800), (1e9, 0)], 100),
        (
            np.vstack(
                [RNG.uniform(-200, 1200, (1200, 2)), RNG.normal(300, 0.01, (600, 2))]
            ),
            450,
        ),
        ([(x, y) for x in range(0, 1001, 50) for y in range(0, 1001, 50)], 250),
        ([(10 * step, 7 * step) for step in range(100)], 20),
        (np.column_stack([500 + 400 * np.cos(ANGLES), 500 + 400 * np.sin(ANGLES)]), 20),
        (RNG.uniform(-500, 1500, (200, 2)), 12),
    ],
    ids=["single", "outlier", "hot spot", "grid", "line", "circle", "tiny blocks"],
)
def test_cells_match_brute_force(spark, monkeypatch, sites, block):
    monkeypatch.setattr(voronoi, "MAX_BLOCK_SITES", block)
    sites = np.array(sites, float)
    cells = voronoi.voronoi_cells(
        StoredPoints(points(spark, "id", sites)), BOUNDING_BOX
    ).collect()
    areas = np.zeros(len(sites))
    np.add.at(
        areas,
        [row.id for row in cells],
        [shoelace_area(np.array(row.geom[0][0])) for row in cells],
    )
    assert areas == approx(
        [shoelace_area(voronoi_cell(site, sites, BOUNDING_BOX)) for site in sites],
        rel=1e-6,
        abs=1e-12,
    )
    assert areas.sum() == approx(1e6)


def test_cells_cover_bounding_box_exceeding_lattice_range(spark):
    sites = np.vstack(
        [
            np.random.default_rng(15).uniform(0, 1000, (200, 2)),
            [(3e11, 7e11), (-9e11, 1e11)],
        ]
    )
    cells = voronoi.voronoi_cells(
        StoredPoints(points(spark, "id", sites)), Box(-2e12, -2e12, 2e12, 2e12)
    ).collect()
    assert len(cells) == len(sites)
    assert sum(shoelace_area(np.array(row.geom[0][0])) for row in cells) == approx(
        16e24
    )


def test_returns_no_cells_without_sites_or_bounding_box(spark):
    assert voronoi.voronoi_cells(
        StoredPoints(points(spark, "id", [])), BOUNDING_BOX
    ).isEmpty()
    assert voronoi.voronoi_cells(
        StoredPoints(points(spark, "id", [(1, 1)])), None
    ).isEmpty()
