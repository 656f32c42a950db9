"""Test variable screening and hot spots on synthetic census data, and screening against pandas on the real tables."""

import math

import pyarrow as pa
import pytest

from arealis.plans.census.dictionary import RESIDENTS_VARIABLE
from tests.support.datasets import (
    Dataset,
    assert_rows,
    make_census_tables,
    copy_tables,
    write_tables,
)
from tests.support.shapes import box, geom

VARIABLE_FLAGS = {
    RESIDENTS_VARIABLE: True,
    "cats": True,
    "dogs": True,
    "owls": None,
    "flat": True,
    "density": False,
    "rare": False,
}
CSV_LINES = [
    f"geography code,Rural Urban,{','.join(VARIABLE_FLAGS)}",
    *["E1,Total,10,1,3,2,5,4,1", "E2,,20,4,4,8,10,4,", "E3,Total,10,3,1,x,5,7,"],
    *["E4,Total,0,5,5,5,5,5,5", "E4,Urban,9,9,9,9,9,9,9"],
]


@pytest.fixture(scope="module")
def by_hand(spark, jts, tmp_path_factory):
    input_dir = write_tables(
        tmp_path_factory.mktemp("statistics"),
        variable_names=[
            (i, "KS101", name, name, name, flag)
            for i, (name, flag) in enumerate(VARIABLE_FLAGS.items())
        ],
        area_boundaries=[
            (f"E{i}", "lsoa", "", geom([box(i, 0, i + 1, 1)])) for i in (1, 2, 3, 4)
        ],
        **make_census_tables({"2011/england_wales/KS101.csv": CSV_LINES}),
    )
    return Dataset(spark, jts, input_dir)


def test_screening_matches_hand_computed_values(by_hand):
    assert_rows(
        by_hand.run("variable_screening"),
        [
            ("cats", True, 0, 0.2, 0.1, 1.0, "dogs"),
            ("dogs", True, 0, 0.2, 0.1, 1.0, "cats"),
            ("owls", False, 1, 0.3, math.sqrt(0.02), 1.0, "cats"),
            ("flat", True, 0, 0.5, 0.0, None, None),
            ("density", False, 0, 5.0, math.sqrt(3), math.sqrt(0.75), "cats"),
            ("rare", False, 2, 0.1, None, None, None),
        ],
    )


def test_screening_respects_delivery_dir_rural_urban_and_exempt_options(
    by_hand, tmp_path
):
    (tmp_path / "2011/england_wales").mkdir(parents=True)
    (tmp_path / "2011/england_wales/KS101.csv").write_text(
        "\n".join([*CSV_LINES, "E5,Urban,10,2,0,0,0,3,0"])
    )
    result_df = by_hand.run(
        "variable_screening",
        delivery_dir=str(tmp_path),
        rural_urban="Urban",
        exempt=["cats"],
    )
    assert_rows(
        result_df.where("name in ('cats', 'density')")["name", "mean_rate"],
        [("cats", 5.0), ("density", 0.5)],
    )


def test_screening_matches_pandas(data, tmp_path):
    def include_all(entries):
        return entries.set_column(5, "included", pa.array([True] * len(entries)))

    def filter_totals(lines):
        return lines.filter(
            [
                ",Urban" not in line and ",Rural" not in line
                for line in lines["csv_line"].to_pylist()
            ]
        )

    input_dir = copy_tables(
        data.folder, tmp_path, variable_names=include_all, census_lines=filter_totals
    )
    facts = (
        Dataset(data.spark, data.jts, input_dir)
        .expected("census_facts_2011")
        .to_pandas()
    )
    facts = facts.pivot(index="geo_id", columns="name", values="value")
    residents = facts.pop(RESIDENTS_VARIABLE)
    included = set(data.expected("variable_dictionary")["name"].to_pylist())
    rates = facts.div(residents, axis=0).assign(
        density=facts.density, area_hectares=facts.area_hectares
    )[residents > 0]
    abs_corr, expected = rates.corr().abs(), []
    for name, series in rates.items():
        others = [
            col
            for col in sorted(included & set(rates) - {name})
            if rates[[name, col]].dropna().nunique().min() > 1
        ]
        max_corr = max(abs_corr[name][others], default=None)
        most_correlated = next(
            (other for other in others if abs_corr[name][other] >= max_corr - 1e-9),
            None,
        )
        mean, stddev = (
            None if math.isnan(value) else value
            for value in (series.mean(), series.std())
        )
        expected.append(
            (
                name,
                name in included,
                int(facts[name].isna().sum()),
                mean,
                stddev,
                max_corr,
                most_correlated,
            )
        )
    assert_rows(
        data.spark.createDataFrame(data.result("variable_screening")),
        expected,
        rel=1e-9,
    )


def test_hot_spots_match_hand_computed_values(by_hand):
    # The "cats" z-scores are -1, 0 and 1 along a row of adjacent areas. The fourth area has no residents.
    edge_score = 1 / math.sqrt(2 / 3)
    result_df = by_hand.run("census_hot_spots", critical_score=1.2).where(
        "name != 'dogs'"
    )
    expected = [
        ("E1", "cats", 2, -edge_score, "cold"),
        ("E2", "cats", 3, None, None),
        ("E3", "cats", 2, edge_score, "hot"),
    ]
    assert_rows(result_df, expected)
