"""Test the census repair job on a synthetic delivery with hand-computed expected values."""

import pytest

from arealis.plans.census.dictionary import RESIDENTS_VARIABLE
from arealis.sources.store import DatasetStore
from tests.support.datasets import (
    Dataset,
    assert_rows,
    make_census_tables,
    write_tables,
)

VARIABLE_NAME_ROWS = [
    (1, "KS101", "People", "People", RESIDENTS_VARIABLE, True),
    (2, "KS101", "Boats", "Boats", "Boats", True),
]
ENGLAND_CSV_LINES = [
    "geography code,People,Boats",
    *[
        "A1,100,99",
        "A1,100,10",
        "A1,,x",
    ],  # corrected to 10 boats; the third line has no valid values to apply
    "A2,50,x",  # imputed from the rate of small area A
    "B1,200,",  # no other output area in B has residents, so imputation falls back to the overall rate: 120 / 600
    "B2,0,7",
    "AC,300,30",  # belongs to two small areas, but counts only once in the overall rate
    "X1,200,80",  # belongs to no small area, but still counts in the overall rate
]
AREA_PARENTS = [
    ("A1", "A"),
    ("A2", "A"),
    ("A3", "A"),
    ("B1", "B"),
    ("B2", "B"),
    ("AC", "A"),
    ("AC", "C"),
    ("S01", "S"),
]


def files(*extra_lines):
    return {
        "2021/england_wales/KS101-oa.csv": [*ENGLAND_CSV_LINES, *extra_lines],
        "2011/scotland/KS/KS101.csv": [",People", "S01,30"],
        "2011/england_wales/KS101.csv": ["geography code,People,Boats", "A1,1,1"],
    }


def make_census_dataset(spark, jts, input_dir, *extra_lines):
    postcodes = [
        (f"P{i}", None, None, *pair)
        for i, pair in enumerate([*AREA_PARENTS, *AREA_PARENTS, ("C2", "C")])
    ]
    census = make_census_tables(files(*extra_lines))
    return Dataset(
        spark,
        jts,
        write_tables(
            input_dir,
            variable_names=VARIABLE_NAME_ROWS,
            postcode_directory=postcodes,
            **census,
        ),
    )


@pytest.fixture(scope="module")
def repaired(spark, jts, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("repaired")
    result_df = make_census_dataset(
        spark, jts, tmp_path_factory.mktemp("delivery")
    ).run("census_repair_2021", output_dir)
    return result_df, DatasetStore(spark, output_dir)


def test_applies_corrections_and_imputes_from_area_or_overall_rate(repaired):
    assert_rows(
        repaired[0],
        [
            *[
                ("A", RESIDENTS_VARIABLE, 450.0, 0, 1),
                ("A", "boats", 10 + 30 + 50 * 40 / 400, 1, 1),
            ],
            *[
                ("B", RESIDENTS_VARIABLE, 200.0, 0, 0),
                ("B", "boats", 7 + 200 * 120 / 600, 1, 0),
            ],
            *[("C", RESIDENTS_VARIABLE, 300.0, 0, 0), ("C", "boats", 30.0, 0, 0)],
            *[
                ("S", RESIDENTS_VARIABLE, 30.0, 0, 0),
                ("S", "boats", 30 * 120 / 600, 1, 0),
            ],
        ],
    )


def test_quarantined_cells_are_saved_with_reason(repaired):
    assert_rows(
        repaired[1].load("census_quarantine_2021").drop("file_id"),
        [
            *[
                (1, RESIDENTS_VARIABLE, "replaced", "A1", "100", 2),
                (1, "boats", "replaced", "A1", "99", 2),
            ],
            *[
                (3, RESIDENTS_VARIABLE, "missing", "A1", None, None),
                (3, "boats", "unreadable", "A1", "x", None),
            ],
            *[
                (4, "boats", "unreadable", "A2", "x", None),
                (5, "boats", "missing", "B1", None, None),
            ],
        ],
    )


def test_later_csv_line_overrides_earlier_across_input_splits(
    spark, jts, repaired, tmp_path
):
    session = spark.newSession()
    delivery_dir = tmp_path / "published"
    session.conf.set("spark.sql.files.maxPartitionBytes", "32")
    for path, lines in files().items():
        (delivery_dir / path).parent.mkdir(parents=True)
        (delivery_dir / path).write_text("\n".join(lines))
    result_df = make_census_dataset(session, jts, tmp_path, "A1,7,7").run(
        "census_repair_2021", delivery_dir=str(delivery_dir)
    )
    assert_rows(result_df, repaired[0].collect())


def test_unresolved_null_is_logged_and_saved_facts_are_not_overwritten(
    spark, jts, repaired, tmp_path, caplog
):
    saved_rows = [
        ("A", 450.0, 45.0),
        ("B", 200.0, 47.0),
        ("C", 300.0, 30.0),
        ("S", 30.0, 6.0),
    ]
    store = repaired[1]
    assert_rows(store.load("census_repaired_2021"), saved_rows)
    assert not store.exists("census_facts_2021")

    rerun_store = DatasetStore(spark, tmp_path / "output")
    rerun_store.save("census_repaired_2021", store.load("census_repaired_2021"))
    result_df = make_census_dataset(spark, jts, tmp_path, "C2,NA,4").run(
        "census_repair_2021", rerun_store.root
    )
    assert_rows(
        result_df.where("geo_id = 'C'"),
        [("C", RESIDENTS_VARIABLE, None, 0, 0), ("C", "boats", 34.0, 0, 0)],
    )
    assert caplog.text.rstrip().endswith(f"missing for: {RESIDENTS_VARIABLE}")
    assert_rows(rerun_store.load("census_repaired_2021"), saved_rows)
    assert rerun_store.load("census_quarantine_2021").where("line_id = 9").count() == 1
