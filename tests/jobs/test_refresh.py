"""Test catchment refresh on a synthetic island: one small area of 1,000 residents, plus an islet outside any area."""

from datetime import date

import pytest

from arealis.plans.census.dictionary import RESIDENTS_VARIABLE
from arealis.sources.store import DatasetStore
from tests.support.datasets import (
    Dataset,
    assert_rows,
    make_census_tables,
    write_tables,
)
from tests.support.shapes import box, geom

ISLAND = geom([box(390_000, 300_000, 410_000, 310_000)])
ISLAND_M2 = 2e8
OLD, NEW = date(2022, 6, 1), date(2023, 1, 5)
# The island's centroid is at 2.0014 degrees west.
WEST = ("West", "52.64", "-2.1014")
EAST = (None, "52.640", "-1.9014")
SEA = ("Sea", "40", "-2")
VISITS = [
    (1, OLD, WEST),
    (1, OLD, SEA),
    (2, OLD, EAST),
    (1, NEW, WEST),
    (1, NEW, WEST),
    (2, NEW, EAST),
    (3, NEW, SEA),
]
TABLES = {
    "area_boundaries": [("E1", "lsoa", "", ISLAND)],
    "coastline": [(1, ISLAND), (2, geom([box(391_000, 320_000, 392_000, 321_000)]))],
    "web_views": [(1, 1, "", "", "All Web Site Data"), (2, 1, "", "", "Shop")],
    "web_sessions": [
        (view, day, "United Kingdom", *location, None, None, 1)
        for view, day, location in VISITS
    ],
}


def make_island_dataset(spark, jts, folder, residents):
    files = {
        "2011/england_wales/KS101.csv": ["geography code,People", f"E1,{residents}"]
    }
    entries = [(1, "KS101", "People", "People", RESIDENTS_VARIABLE, True)]
    return Dataset(
        spark,
        jts,
        write_tables(
            folder, variable_names=entries, **TABLES, **make_census_tables(files)
        ),
    )


def test_refresh_from_saved_build_skips_census_inputs_and_preserves_existing_files(
    spark, jts, tmp_path
):
    dataset = make_island_dataset(spark, jts, tmp_path, 1000)
    saved_dir = tmp_path / "saved"
    with pytest.raises(FileNotFoundError, match="traffic_catchments"):
        dataset.run("catchment_refresh", saved_dir=str(saved_dir))
    dataset.run("full_rebuild", saved_dir)
    before = {
        path: path.read_bytes() for path in saved_dir.rglob("*") if path.is_file()
    }
    for name in (
        "variable_names",
        "census_files",
        "census_lines",
        "postcode_directory",
    ):
        (tmp_path / f"{name}.parquet").write_text("deliberately ruined for the test")

    expected = [
        (*SEA, 1, None, 0.0, None, 0.0, None),
        (*WEST, 2, 1, ISLAND_M2, ISLAND_M2 / 2, 1000.0, 500.0),
        (*EAST, None, 2, None, ISLAND_M2 / 2, None, 500.0),
    ]
    assert_rows(
        dataset.run("catchment_refresh", saved_dir, saved_dir=str(saved_dir)),
        expected,
        rel=2e-3,
    )
    after = {
        path: path.read_bytes()
        for path in saved_dir.rglob("*")
        if path.is_file() and "refreshed" not in path.parts
    }
    refreshed_store = DatasetStore(spark, saved_dir / "refreshed")
    row_counts = {
        "traffic_locations": 2,
        "traffic_catchments": 3,
        "area_crosswalk": 2,
        "catchment_facts": 2,
    }
    assert (
        after == before
        and {name: refreshed_store.load(name).count() for name in row_counts}
        == row_counts
    )
    with pytest.raises(ValueError, match="would replace"):
        dataset.run("catchment_refresh", saved_dir, saved_dir=refreshed_store.root)


def test_residents_are_null_when_census_is_incomplete(spark, jts, tmp_path):
    actual = make_island_dataset(spark, jts, tmp_path, "x").run(
        "catchment_refresh", tmp_path / "output", view_name="Shop"
    )
    expected = [
        ("Sea", 1, None, None, None),
        ("West", 2, None, None, None),
        (None, None, 1, None, None),
    ]
    assert_rows(
        actual.select("city", "old_id", "new_id", "old_residents", "new_residents"),
        expected,
    )
    assert not DatasetStore(spark, tmp_path / "output" / "refreshed").exists(
        "catchment_facts"
    )
