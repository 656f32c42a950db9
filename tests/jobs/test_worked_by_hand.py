"""Test the audit and comparison jobs against hand-computed results on small synthetic tables."""

from datetime import date

import pytest

from tests.support.datasets import Dataset, make_census_tables, write_tables
from tests.support.shapes import box, geom

UK = "United Kingdom"
MARCH = date(2021, 3, 1)
APRIL = date(2021, 4, 1)

CENSUS_FILES = {
    "2011/england_wales/KS101.csv": [
        "geography code,Rural Urban,People,Boats,Extra",
        *[
            "E1,Total,100,0,5",
            'E2,Total,"1,200",4,x',
            "E2,Urban,1200,3,",
            "W1,Total,50,2,7",
        ],
    ],
    "2011/scotland/KS/KS101.csv": [",People", "S01,3", "S01,3"],
    "2021/england_wales/_late/.kept/KS101 12:30-oa.csv": [
        "geography code,People,Boats",
        "E01,70,1",
        "E02,80,x",
    ],
    "2011/england_wales/KS999.csv": ["geography code,People", "E1,9"],
    "notes 12:30.txt": ["a note", "", "one line"],
    "_drafts/old.csv.gz": ["not compressed at all"],
}
POSTCODE_DIRECTORY = [
    ("A1  1AA", None, "E01", "E1", "M1", "L1"),
    ("A1  1AA", None, "E01", "E1", "M1", "L1"),
    ("A1  1AB", None, "E02", " E1 ", "M2", "L1"),
    ("A2  1AA", "201001", "E03", "E2", "M2", "L2"),
    ("AB1 1AA", None, "E03", "E2", "M2", "L2"),
    ("AB1 1AB", None, "E03", "NA", "M2", "L2"),
    ("9Z  9ZZ", None, "S01", "S1", "", None),
]
SESSIONS = [
    (1, date(2021, 3, 2), UK, "Ayton", "51.5", "0.5", 600),
    (1, date(2021, 3, 9), UK, "Beeby", "51.5", "1.5", 200),
    (1, date(2021, 4, 1), UK, "(not set)", "0.0000", "0.0000", 200),
    (2, date(2021, 3, 2), UK, "Ayton", "51.50", " 0.5", 5),
    (2, date(2021, 3, 2), UK, "Ayton East", "51.5", "0.5", 5),
    (2, date(2021, 4, 2), UK, "Border", "51.5", "3", 30),
    (2, date(2021, 4, 2), "France", "Ayton", "51.5", "0.5", 999),
]
TABLES = {
    "variable_names": [
        (1, "KS101", "People", "People", "People", True),
        (2, "KS101", "Boats", "Boats", "Boats", True),
    ],
    **make_census_tables(CENSUS_FILES),
    "postcode_directory": [
        (postcode, "200001", *rest) for postcode, *rest in POSTCODE_DIRECTORY
    ],
    "postcode_points": [
        ("A1  1AA", 10, 5, 5),
        ("A1  1AA", 10, 15, 5),
        ("A1  1AB", 10, 15, 5),
        ("AB1 1AA", 10, 50, 5),
    ]
    + [("AB1 1AB", 90, 0, 0)],
    "area_boundaries": [
        ("E1", "lsoa", "", geom([box(0, 0, 10, 10)])),
        ("E2", "lsoa", "", geom([box(10, 0, 20, 10)])),
    ],
    "tv_regions": [
        (1, "West", None, geom([box(0, 51, 2, 52)])),
        (2, "East", None, geom([box(1, 51, 3, 52)])),
    ],
    "web_views": [
        (1, 1, "One", "one.example", "All"),
        (2, 1, "One", "one.example", "Part"),
    ],
    "web_sessions": [(*row[:6], "18-24", "male", row[6]) for row in SESSIONS],
}

EXPECTED_RESULTS = {
    "hierarchy_conflicts": [("lsoa", "E1", 2, "M1", 1), ("msoa", "M2", 2, "L2", 1)],
    "postcode_area_summary": [
        ("A", 3, 2, 2, 2),
        ("AB", 2, 2, 1, 1),
        (None, 1, 1, 1, 0),
    ],
    "postcode_geocode_audit": [
        *[
            ("L1", "agrees", 1),
            ("L1", "elsewhere", 1),
            ("L2", "outside", 1),
            ("L2", "no_point", 1),
        ],
        (None, "no_point", 1),
    ],
    "census_file_catalog": [
        ("2011/england_wales/KS101.csv", "ew2011", "KS101", True, 4),
        ("2011/scotland/KS/KS101.csv", "scotland", "KS101", True, 2),
        (
            "2021/england_wales/_late/.kept/KS101 12:30-oa.csv",
            "ew2021",
            "KS101",
            True,
            2,
        ),
        ("2011/england_wales/KS999.csv", "ew2011", "KS999", False, 1),
        ("notes 12:30.txt", None, None, False, 1),
        ("_drafts/old.csv.gz", None, None, False, 0),
    ],
    "census_facts_2021": [
        ("E1", "people", 150.0),
        ("E1", "boats", None),
        ("S1", "people", 6.0),
        ("S1", "boats", None),
    ],
    "census_duplicate_audit": [
        ("ew2011", "E2", "people", 2, 1),
        ("ew2011", "E2", "boats", 2, 2),
        ("scotland", "S01", "people", 2, 1),
    ],
    "census_missing_audit": [
        (2011, "people", 1, 4, "E2"),
        (2011, "boats", 2, 4, "E2"),
        (2021, "boats", 2, 2, "E1"),
    ],
    "dictionary_match_audit": [(0, "extra", "unclaimed", 2), (1, "boats", "absent", 0)],
    "census_change": [
        *[("E1", "people", 100.0, 150.0, 1.5), ("E1", "boats", 0.0, None, None)],
        *[("E2", "people", None, None, None), ("E2", "boats", None, None, None)],
        *[("W1", "people", 50.0, None, None), ("W1", "boats", 2.0, None, None)],
    ],
    "approx_busy_cities": [
        (MARCH, "Ayton", 605, 810),
        (MARCH, "Beeby", 200, 810),
        (APRIL, "Border", 30, 30),
    ],
    "traffic_by_region": [
        *[(1, MARCH, 1, 800), (1, MARCH, 2, 200), (1, APRIL, None, 200)],
        *[(2, MARCH, 1, 10), (2, APRIL, None, 30)],
    ],
}


@pytest.fixture(scope="module")
def answer(spark, jts, tmp_path_factory):
    dataset = Dataset(
        spark, jts, write_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)
    )
    return lambda job, **options: sorted(
        map(tuple, dataset.run(job, **options).collect()), key=str
    )


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_matches_hand_computed_result(answer, job):
    assert answer(job) == sorted(EXPECTED_RESULTS[job], key=str)


def test_benchmark_index_uses_highest_traffic_view_as_baseline(answer):
    expected = [
        (1, 51.5, 0.5, 0.6, 0.6, 100),
        (1, 51.5, 1.5, 0.2, 0.2, 100),
        (2, 51.5, 0.5, 0.25, 0.6, 125 / 3),
    ]
    assert answer("view_benchmark_index", min_rows=3) == [
        pytest.approx(row) for row in expected
    ]


def test_facts_support_rural_urban_filter_and_dictionary_csv(answer, tmp_path):
    dictionary_path = tmp_path / "dictionary.csv"
    header = "entry_id,table_code,scot_name,eng_wa_name,common_name,included"
    dictionary_path.write_text(f"{header}\n1,KS101,People,People,Souls,true\n")
    facts = answer(
        "census_facts_2011", dictionary_csv=str(dictionary_path), rural_urban="Total"
    )
    assert facts == [
        ("E1", "souls", 100),
        ("E2", "souls", 1200),
        ("S1", "souls", 6),
        ("W1", "souls", 50),
    ]


def test_top_cities_are_ranked_by_name_or_sessions(answer):
    by_name, by_sessions = (
        answer("city_demographic_shares", n_cities=1, by_sessions=flag)
        for flag in (False, True)
    )
    # By name, "(not set)" ranks first for view 1 and is filtered out after the limit, so that view has no rows.
    assert [row[:2] for row in by_name] == [(2, "Ayton")]
    assert [row[:2] for row in by_sessions] == [(1, "Ayton"), (2, "Border")]
