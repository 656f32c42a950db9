"""Test the layer coverage audit against JTS, on the real tables and on synthetic layers."""

from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from arealis.functions.crs import WGS84_SRID, get_srid
from arealis.sources.shapefile import write_layers
from arealis.sources.store import DatasetStore
from arealis.sources.tables import InputTables
from tests.support.datasets import Dataset, assert_same_rows, copy_tables, write_tables
from tests.support.shapes import random_ring, box, close_rings, layer

SHARE_COLUMNS = ("coast_share", "land_share", "region_share", "contested_share")


def assert_shares(jts, rows, areas, coast, land, regions):
    region_overlaps = [jts.intersection(*pair) for pair in combinations(regions, 2)]
    unions = [jts.union(shapes) for shapes in (coast, land, regions, region_overlaps)]
    assert sorted(row["geo_id"] for row in rows) == sorted(areas)
    for row in rows:
        area_m2 = jts.ground_area(shape := areas[row["geo_id"]])
        shares = [
            (
                jts.ground_area(jts.intersection(shape, union)) / area_m2
                if area_m2
                else None
            )
            for union in unions
        ]
        assert row["area_m2"] == approx(area_m2, rel=1e-6) and [
            row[name] for name in SHARE_COLUMNS
        ] == approx(shares, abs=1e-6)


def test_small_area_coverage_shares_match_jts(data):
    rows = data.rows("layer_coverage_audit")
    regions = list(data.ground("tv_regions").values())
    assert_shares(
        data.jts, rows, data.british_areas, data.coast.values(), [data.britain], regions
    )
    assert all(
        any(0.01 < (row[name] or 0) < 0.99 for row in rows)
        for name in SHARE_COLUMNS[:3]
    )


@pytest.mark.parametrize("max_tile_edges", [50_000, 150])
def test_overlapping_shapefile_regions_are_not_double_counted(
    spark, jts, tmp_path, monkeypatch, max_tile_edges
):
    monkeypatch.setattr(
        "arealis.operators.spatial.dissolve.MAX_TILE_EDGES", max_tile_edges
    )
    rng = np.random.default_rng(26)

    def make_polygon(x, y, radius):
        return [
            [
                (east / 1e3, 50 + north / 1e3)
                for east, north in random_ring(rng, x, y, radius, 90)
            ]
        ]

    shapes = {
        "area": {
            f"E{x}{y}": [box(x / 10, 50 + y / 10, x / 10 + 0.1, 50.1 + y / 10)]
            for x in range(4)
            for y in (0, 1)
        },
        "coastline": {
            "a": make_polygon(100, 100, 150),
            "b": make_polygon(250, 100, 120),
        },
        "country": {
            "England": make_polygon(100, 80, 120),
            " Northern Ireland": make_polygon(300, 80, 90),
            " ": make_polygon(200, 150, 90),
        },
        "region": {
            "1": make_polygon(150, 100, 100),
            "2": make_polygon(200, 100, 100),
            "3": make_polygon(180, 60, 90),
        },
    }
    shapes["area"] |= {
        "E8": None,
        "E9": [[(0, 50), (0.4, 50.2), (0.4, 50), (0, 50.2)]],
        "N1": [box(0, 50, 1, 51)],
    }
    shapes["region"] |= dict.fromkeys("45", make_polygon(350, 150, 40))
    key_cols = {
        "area": "GEO_CODE",
        "coastline": "name",
        "country": "NAME_1",
        "region": "region_name",
    }
    layers = {
        name: layer(spark, key_cols[name], features, WGS84_SRID)
        for name, features in shapes.items()
    }
    layers["coastline"] = layers["coastline"].drop("name")
    layers["region"] = layers["region"].selectExpr("*", "'' as macro_name")
    write_layers(spark, layers, str(tmp_path / "files"))

    options = {f"{name}_shapefiles": str(tmp_path / "files" / name) for name in shapes}
    rows = (
        Dataset(spark, jts, write_tables(tmp_path))
        .run("layer_coverage_audit", **options)
        .toArrow()
        .to_pylist()
    )
    areas, coast, land, regions = (
        {key: jts.even_odd(close_rings(features[key])) for key in features}
        for features in shapes.values()
    )
    del areas["N1"]
    assert_shares(
        jts, rows, areas, coast.values(), [land["England"]], list(regions.values())
    )
    assert (
        sum(
            0 < (row["contested_share"] or 0) < (row["region_share"] or 0)
            for row in rows
        )
        >= 4
    )


def test_saved_layers_are_reusable_by_outline_sector_and_region_jobs(small, tmp_path):
    small.run("layer_coverage_audit", output_dir := tmp_path / "output")
    for name in (names := ["country_shapes", "tv_regions"]):
        saved_df = DatasetStore(small.spark, output_dir).load(name)
        input_df = InputTables(small.spark, str(small.folder))[name]
        assert saved_df.dtypes == input_df.dtypes and get_srid(saved_df) == WGS84_SRID
    empty_layers_dir = copy_tables(
        small.folder, tmp_path, **dict.fromkeys(names, lambda table: table.slice(0, 0))
    )
    for job in ("national_outline", "postcode_sector_shapes", "region_lookup"):
        result_df = Dataset(small.spark, small.jts, empty_layers_dir).run(
            job, layers_dir=str(output_dir)
        )
        assert_same_rows(result_df.toArrow(), small.result(job))
