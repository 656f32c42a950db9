"""One hand-computed test case for each job that is otherwise only compared with SQL. All data is synthetic.

Three small areas of 10 km by 10 km lie in a row, from about 2.15 to 1.70 degrees west at 52.64 degrees north.
"""

from datetime import date

import pytest

from arealis.plans.census.dictionary import RESIDENTS_VARIABLE
from tests.support.datasets import (
    Dataset,
    assert_rows,
    make_census_tables,
    write_tables,
)
from tests.support.shapes import box, geom

CENSUS_FILES = {
    "2011/england_wales/KS101.csv": [
        "geography code,People,65+",
        "E1,100,50",
        'E2,"1,000",400',
        "E3,900,-",
    ],
    "2021/england_wales/KS101-oa.csv": [
        "geography code,65+,People,People",
        "O1,5,20,x",
        ",1,1,1",
    ],
}
WEST = ("West", "52.64", "-2.1")
EAST = ("East", "52.64", "-1.75")
NOWHERE = ("(not set)", "0.0000", "0.0000")
VISITS = [(1, WEST, 6), (1, EAST, 2), (1, NOWHERE, 2), (2, WEST, 1), (4, EAST, 9)]
POSTCODES = {
    "A1  1AA": ("E1", 395_000),
    "A1  1AB": ("E2", 401_000),
    "A1  1AC": ("E2", 410_000),
}
TABLES = {
    **make_census_tables(CENSUS_FILES),
    "variable_names": [
        (1, "KS101", "", "people", RESIDENTS_VARIABLE, True),
        (2, "KS101", "", "65+", "Age 65 plus", True),
    ],
    "postcode_directory": [
        (code, None, None, f"O{i}", entry[0])
        for i, (code, entry) in enumerate(POSTCODES.items(), 1)
    ],
    "postcode_points": [
        (code, 10, easting, 305_000, "a.csv")
        for code, (_, easting) in POSTCODES.items()
    ],
    "area_boundaries": [
        (f"E{i}", "lsoa", f" Area {i}", geom([box(x, 300_000, x + 10_000, 310_000)]))
        for i, x in enumerate(range(390_000, 420_000, 10_000), 1)
    ],
    "web_views": [
        (view, 7, "Firm", f"{view}.example", "All Web Site Data") for view in (1, 2, 3)
    ],
    "web_sessions": [
        (view, date(2021, 5, 1), "United Kingdom", *location, None, None, n)
        for view, location, n in VISITS
    ],
}

# Maps each job to the columns to compare and the expected rows.
EXPECTED_RESULTS = {
    "census_header_labels": (
        "file_id position clean_label",
        [(0, 1, "geography_code"), (0, 2, "people"), (0, 3, "x65")]
        + [
            (1, 1, "geography_code"),
            (1, 2, "x65"),
            (1, 3, "people"),
            (1, 4, "people_2"),
        ],
    ),
    "census_cells": (
        "geo_id clean_label value",
        [
            ("E1", "people", 100.0),
            ("E1", "x65", 50.0),
            ("E2", "people", 1000.0),
            ("E2", "x65", 400.0),
        ]
        + [
            ("E3", "people", 900.0),
            ("E3", "x65", 0.0),
            ("O1", "x65", 5.0),
            ("O1", "people", 20.0),
        ]
        + [
            ("O1", "people_2", None),
            (None, "x65", 1.0),
            (None, "people", 1.0),
            (None, "people_2", 1.0),
        ],
    ),
    "harmonised_cells": (
        "line_id name value",
        [
            (line, RESIDENTS_VARIABLE, value)
            for line, value in [(1, 100.0), (2, 1000.0), (3, 900.0), (101, 20.0)]
        ]
        + [
            (line, "age_65_plus", value)
            for line, value in [(1, 50.0), (2, 400.0), (3, 0.0), (101, 5.0)]
        ],
    ),
    "age_rate_table": (
        "geo_id residents age_65_plus age_0_to_17",
        [("E1", 20.0, 0.25, None)],
    ),
    "census_hierarchy_rollup": (
        "level parent_id name value",
        [
            ("country", "E", RESIDENTS_VARIABLE, 20.0),
            ("country", "E", "age_65_plus", 5.0),
        ],
    ),
    "boundary_shapefile_load": (
        "geo_label n_rings n_vertices min_x length_m",
        [(f"Area {i}", 1, 5, 380_000.0 + 10_000 * i, 40_000.0) for i in (1, 2, 3)],
    ),
    "area_neighbours": (
        "geo_id neighbour_id border_m",
        [("E1", "E2", 10_000.0), ("E2", "E3", 10_000.0)],
    ),
    "postcode_points_load": (
        "postcode longitude latitude",
        [
            ("A1  1AA", -2.0753, 52.6427),
            ("A1  1AB", -1.9867, 52.6427),
            ("A1  1AC", -1.8537, 52.6426),
        ],
    ),
    "postcodes_in_areas": (
        "postcode geo_id",
        [("A1  1AA", "E1"), ("A1  1AB", "E2"), ("A1  1AC", None)],
    ),
    "postcode_nearest_location": (
        "postcode location_id",
        [("A1  1AA", 2), ("A1  1AB", 2), ("A1  1AC", 1)],
    ),
    "postcode_weighted_facts": (
        "location_id name value",
        [
            (2, RESIDENTS_VARIABLE, 600.0),
            (2, "age_65_plus", 250.0),
            (1, RESIDENTS_VARIABLE, 500.0),
            (1, "age_65_plus", 200.0),
        ],
    ),
    "snapshot_report_rows": (
        "view_id city sessions",
        [
            (1, "West", 6),
            (1, "East", 2),
            (1, "(not set)", 2),
            (2, "West", 1),
            (3, None, None),
        ],
    ),
    "view_location_shares": (
        "view_id position city share",
        [
            (1, 1, "West", 0.6),
            (1, 2, "(not set)", 0.2),
            (1, 3, "East", 0.2),
            (2, 1, "West", 1.0),
        ],
    ),
    "locations_in_areas": (
        "geo_code city",
        [("E1", "West"), ("E2", None), ("E3", "East")],
    ),
    "overlapping_views": ("view_id other_view_id n_shared jaccard", [(1, 2, 1, 0.5)]),
    "contiguous_zones": ("geo_id zone_id", [("E1", "E1"), ("E2", "E1"), ("E3", "E3")]),
}


@pytest.fixture(scope="module")
def results(spark, jts, tmp_path_factory):
    return Dataset(
        spark, jts, write_tables(tmp_path_factory.mktemp("steps"), **TABLES)
    ).results(EXPECTED_RESULTS)


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_matches_hand_computed_result(spark, results, job):
    columns, expected = EXPECTED_RESULTS[job]
    assert_rows(
        spark.createDataFrame(results[job].select(columns.split())), expected, abs=2e-4
    )
