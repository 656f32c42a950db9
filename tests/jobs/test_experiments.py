"""Test matched markets, campaign lift and the audience index. Hand-computed cases use synthetic traffic."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.support.datasets import Dataset, assert_rows, write_tables
from tests.support.shapes import box, geom

UK, MONDAY = "United Kingdom", date(2021, 3, 1)


def test_matched_markets_equal_brute_force(data):
    query = """
        SELECT shape_id, (session_date - DATE '2021-01-04') // 7 AS week, sum(sessions)::BIGINT AS sessions
        FROM sessions JOIN placed USING (x, y)
        WHERE layer = 'lad' AND session_date BETWEEN '2021-01-04' AND '2022-12-25'
        GROUP BY ALL
    """
    series = defaultdict(lambda: np.zeros(103))
    regions = data.ground("tv_regions")
    weekly = data.sql(
        query,
        sessions=data.expected("home_sessions"),
        placed=data.expected("coordinates_in_shapes"),
    )
    for row in weekly.to_pylist():
        series[row["shape_id"]][row["week"]] = row["sessions"]
    centroids = {code: data.boundaries[code].getCentroid() for code in series}
    region_ids = {
        code: {key for key, shape in regions.items() if shape.contains(centroids[code])}
        for code in series
    }

    expected = []
    for code, target in series.items():
        candidates = [
            other
            for other in series
            if other != code and not region_ids[code] & region_ids[other]
        ]
        corr = {other: np.corrcoef(target, series[other])[0, 1] for other in candidates}
        controls = sorted(
            candidates, key=lambda other: (-round(corr[other], 9), other)
        )[:3]
        expected += [
            (code, rank, other, corr[other], target.sum() / series[other].sum())
            for rank, other in enumerate(controls, 1)
        ]
    assert_rows(
        data.spark.createDataFrame(data.result("matched_markets")), expected, rel=1e-9
    )
    assert expected


def test_campaign_lift_matches_hand_computed_values(spark, jts, tmp_path):
    # The longitudes fall in West only, East only, both and neither. Week 4 is a gap between baseline and campaign.
    weekly_counts = {
        (1, "0.5"): [3, 4, 8, 9, 500, 20],
        (1, "2.5"): [1, 2, 3, 4, 0, 5],
        (1, "1.5"): [70] * 6,
        (1, "9"): [90, 0, 90],
        (2, "0.5"): [1, 0, 0, 0, 0, 6],
    }
    sessions = [
        (
            view_id,
            MONDAY + timedelta(weeks=week, days=week),
            UK,
            "",
            "51.5",
            longitude,
            None,
            None,
            n,
        )
        for (view_id, longitude), counts in weekly_counts.items()
        for week, n in enumerate(counts)
        if n
    ]
    regions = [
        (1, "West", None, geom([box(0, 51, 2, 52)])),
        (2, "East", None, geom([box(1, 51, 3, 52)])),
    ]
    dataset = Dataset(
        spark, jts, write_tables(tmp_path, web_sessions=sessions, tv_regions=regions)
    )
    periods = {
        "base_start": "2021-03-01",
        "base_weeks": 4,
        "campaign_start": "2021-04-05",
        "campaign_weeks": 1,
    }

    # West and East have baseline means of 6 and 2.5, centred sums of squares of 26 and 5, and a cross-product sum of 11.
    west_pred = 6 + 11 / 5 * 2.5
    east_pred = 2.5 + 11 / 26 * 14
    expected = [
        (
            1,
            1,
            20,
            west_pred,
            20 - west_pred,
            math.sqrt((26 - 11**2 / 5) / 2 * (1 + 1 / 4 + 2.5**2 / 5)),
        ),
        (
            1,
            2,
            5,
            east_pred,
            5 - east_pred,
            math.sqrt((5 - 11**2 / 26) / 2 * (1 + 1 / 4 + 14**2 / 26)),
        ),
        (2, 1, 6, None, None, None),
    ]
    assert_rows(dataset.run("regional_campaign_lift", **periods), expected)
    with pytest.raises(ValueError, match="before it starts"):
        dataset.run("regional_campaign_lift", **periods | {"base_weeks": 6})


def test_audience_index_matches_hand_computed_values(spark, jts, tmp_path):
    young, old = ("18-24", "male"), ("65+", "female")
    rows = [
        *[
            (1, "Ayr", *young, 3),
            (1, "Ayr", None, "male", 1),
            (1, "Bath", *old, 0),
            (1, "(not set)", *old, 50),
        ],
        *[(2, "Ayr", *young, 2), (2, "Ayr", *young, 2), (2, None, *old, 9)],
        *[(3, "Ayr", *old, 5), (9, "Ayr", *old, 5)],
    ]
    sessions = [
        (view_id, MONDAY, UK, city, "1", "1", *rest) for view_id, city, *rest in rows
    ]
    views = [(view_id, 1, "", f"{view_id}.example") for view_id in (1, 2, 3)]
    dataset = Dataset(
        spark, jts, write_tables(tmp_path, web_sessions=sessions, web_views=views)
    )
    expected = [
        (1, "Ayr", "18-24_male", 1, 3, 0.75, 0.875, 600 / 7),
        (1, "Ayr", None, 1, 1, 0.25, 0.125, 200.0),
        (1, "Bath", "65+_female", 2, 0, None, None, None),
        (2, "Ayr", "18-24_male", 1, 4, 1.0, 0.875, 800 / 7),
        (3, "Ayr", "65+_female", 1, 5, 1.0, 0.0, None),
    ]
    assert_rows(dataset.run("city_audience_index", min_rows=2), expected)
