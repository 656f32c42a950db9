"""Test segment reach by macro region and the top sectors per view. The hand-computed cases use synthetic data."""

import pytest
from pytest import approx

from arealis.plans.catchments.weights import crosswalk_from, sector_weights
from arealis.plans.census.dictionary import RESIDENTS_VARIABLE
from arealis.plans.segments.jobs import segment_reach_by_region
from arealis.plans.segments.targeting import top_sectors
from arealis.sources.store import DatasetStore
from arealis.sources.tables import InputTables
from tests.support.datasets import assert_rows


def test_reach_from_saved_datasets_matches_hand_computed_result(spark, tmp_path):
    store = DatasetStore(spark, tmp_path)
    residents = dict(A=100.0, B=300.0, C=200.0, D=400.0, E=900.0)
    store.save(
        "census_facts_2011",
        spark.createDataFrame(residents.items(), ["geo_id", RESIDENTS_VARIABLE]),
    )
    with pytest.raises(
        FileNotFoundError, match="named area_segmentation or region_lookup"
    ):
        segment_reach_by_region(spark, "no such folder", saved_dir=store.root)

    regions = [
        ("A", "North"),
        ("A", "North"),
        ("A", "South"),
        ("B", "North"),
        ("C", None),
        ("E", "South"),
    ]
    store.save(
        "region_lookup",
        spark.createDataFrame(regions, "geo_id string, macro_name string"),
    )
    clusters = zip("ABCDE", [1, 2, 2, 1, None])
    store.save(
        "area_segmentation",
        spark.createDataFrame(clusters, "geo_id string, cluster int"),
    )
    expected = [
        *[
            ("North", 1, 1, 100.0, 0.25, 50.0),
            ("North", 2, 1, 300.0, 0.75, 150.0),
            ("South", 1, 1, 100.0, 1.0, 200.0),
        ],
        *[(None, 1, 1, 400.0, 2 / 3, 400 / 3), (None, 2, 1, 200.0, 1 / 3, 200 / 3)],
    ]
    assert_rows(
        segment_reach_by_region(spark, "no such folder", saved_dir=store.root), expected
    )


def test_reach_is_empty_iff_census_is_incomplete(data, small):
    for dataset in (data, small):
        reach = dataset.frame("segment_reach_by_region")
        assert reach.empty == bool(
            dataset.result("census_facts_2011")["value"].null_count
        )
        assert all(
            share == approx(1)
            for share in reach.groupby("macro_name", dropna=False).share.sum()
        )


def test_top_sectors_match_hand_computed_result(spark):
    areas = spark.createDataFrame(
        zip("ABC", [1, 2, 3], [100.0, 400.0, 10.0]), ["geo_id", "cluster", "residents"]
    )
    segment_mix = spark.createDataFrame(
        [(7, 1, 5.0), (7, 2, 4.0), (8, 3, 1.0)], ["view_id", "cluster", "sessions"]
    )
    weights = [
        ("A", "P", 0.2),
        ("A", "Q", 0.3),
        ("A", "R", 0.495),
        ("A", "tiny", 0.005),
        ("B", "R", 0.12375),
    ]
    weights = spark.createDataFrame(
        [*weights, ("B", "S", 0.1), ("C", "S", 1.0)],
        ["geo_id", "post_sector", "area_pct"],
    )
    expected = [
        (7, 1, "P", 20.0, 50.0),
        (7, 2, "Q", 30.0, 50.0),
        (7, 3, "R", 99.0, 30.0),
    ]
    expected += [
        (8, 1, "S", 50.0, 20.0),
        (8, 2, "P", 20.0, 0.0),
        (8, 3, "Q", 30.0, 0.0),
    ]
    assert_rows(top_sectors(areas, segment_mix, weights, 3, 3), expected)


def test_sector_targeting_matches_brute_force_scoring(small):
    tables = InputTables(small.spark, str(small.folder))
    crosswalk, locations, weights = (
        df.toArrow() for df in (*crosswalk_from(tables), sector_weights(tables))
    )
    query = f"""
        WITH areas AS (
            SELECT geo_id, cluster, value AS residents, sum(value) OVER (PARTITION BY cluster) AS segment_size
            FROM segments_from_fixed_start JOIN census_facts_2011 USING (geo_id) WHERE name = '{RESIDENTS_VARIABLE}'
        ), reached AS (
            SELECT location_id, cluster,
                   residents * area_pct / sum(residents * area_pct) OVER (PARTITION BY location_id) / segment_size AS w
            FROM areas JOIN crosswalk USING (geo_id)
        ), rates AS (
            SELECT view_id, cluster, sum(r.sessions * w) AS rate
            FROM traffic_report r
            JOIN locations l
                ON (r.city, r.latitude, r.longitude) IS NOT DISTINCT FROM (l.city, latitude_text, longitude_text)
            JOIN reached USING (location_id)
            GROUP BY ALL HAVING rate > 0
        )
        SELECT view_id, post_sector, sum(residents * area_pct) AS people,
               1000 * sum(residents * area_pct * coalesce(rate, 0)) / people AS promise
        FROM (SELECT DISTINCT view_id FROM rates) CROSS JOIN (FROM areas JOIN weights USING (geo_id))
        LEFT JOIN rates USING (view_id, cluster)
        GROUP BY view_id, post_sector HAVING people >= 1
    """
    jobs = ["segments_from_fixed_start", "census_facts_2011", "traffic_report"]
    all_scores = small.sql(
        query, *jobs, crosswalk=crosswalk, locations=locations, weights=weights
    ).to_pandas()
    expected = (
        all_scores.sort_values(["view_id", "promise"], ascending=[True, False])
        .groupby("view_id")
        .head(5)
    )
    actual = (
        small.run("sector_targeting", n_sectors=5)
        .toPandas()
        .merge(all_scores)
        .sort_values(["view_id", "position"])
    )
    assert (
        list(actual.view_id) == list(expected.view_id)
        and not actual.duplicated(["view_id", "post_sector"]).any()
    )
    assert (
        list(actual.per_thousand)
        == approx(list(expected.promise))
        == list(actual.promise)
    )
    assert (
        list(actual.residents) == approx(list(actual.people))
        and len(all_scores) > len(actual) > 0
    )
