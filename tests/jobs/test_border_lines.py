import math
from collections import defaultdict
from itertools import pairwise

from pytest import approx

from tests.support.brute_force import merge_segments
from tests.support.datasets import Dataset, assert_rows, write_tables
from tests.support.jts import parse_wkt_rings, geom_to_rings
from tests.support.shapes import box, geom


def test_classifies_borders_of_five_adjacent_areas(spark, jts, tmp_path):
    codes = ["E1", "E2", "E3", "E4", "W5"]
    areas = [
        (code, "lsoa", "", geom([box(i, 0, i + 1, 2)])) for i, code in enumerate(codes)
    ]
    areas += [
        ("M", "msoa", "", geom([box(2, 0, 3, 2)])),
        ("L", "lad", "", geom([box(3, 0, 4, 2)[::-1]])),
    ]
    actual = Dataset(
        spark, jts, write_tables(tmp_path, area_boundaries=[*areas, ("E6", "lsoa")])
    ).run("border_lines")
    inner_borders = enumerate(["lsoa", "msoa", "lad", "country"], 1)
    expected = [
        (kind, x * 1.0, 0.0, x * 1.0, 2.0, False, 1, 2.0) for x, kind in inner_borders
    ]
    assert_rows(
        actual.drop("wkt"), [*expected, ("outer", 0.0, 0.0, 0.0, 2.0, True, 12, 14.0)]
    )


def test_lines_match_reference_merge_of_classified_segments(data):
    codes_by_segment = defaultdict(lambda: defaultdict(set))
    for row in data.table("area_boundaries"):
        for ring in geom_to_rings(row["geom"]):
            for a, b in pairwise(map(tuple, ring.tolist())):
                codes_by_segment[min(a, b), max(a, b)][row["layer"]].add(
                    row["geo_code"]
                )

    def classify_segment(codes):
        matches = {
            "outer": len(codes["lsoa"]) == 1,
            "country": len({code[0] for code in codes["lsoa"]}) > 1,
        } | codes
        return next(
            kind
            for kind in ("outer", "country", "lad", "msoa", "lsoa")
            if matches.get(kind)
        )

    actual = []
    for row in data.rows("border_lines"):
        line = [*map(tuple, parse_wkt_rings(row["wkt"])[0].tolist())]
        actual.append((row["kind"], line))
        assert (row["x1"], row["y1"], row["x2"], row["y2"]) == min(
            min(a, b) + max(a, b) for a, b in pairwise(line)
        )
        assert (row["closed"], row["n_segments"]) == (
            line[0] == line[-1],
            len(line) - 1,
        )
        assert row["length_m"] == approx(
            sum(math.dist(a, b) for a, b in pairwise(line))
        )
    assert sorted(actual) == merge_segments(
        [
            (classify_segment(codes), a, b)
            for (a, b), codes in codes_by_segment.items()
            if a != b and codes["lsoa"]
        ]
    )
