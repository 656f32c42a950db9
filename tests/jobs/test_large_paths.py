"""Test that the core jobs return the same results on the code paths used for large tables."""

import pytest

from tests.support.datasets import Dataset, assert_same_rows
from tests.support.scale import as_if_large

JOBS = [
    "boundary_repair",
    "boundary_overlap_audit",
    "census_facts_2011",
    "traffic_catchments",
    "catchment_facts",
    "segments_from_fixed_start",
    "postcode_sector_shapes",
    "region_lookup",
    "traffic_by_region",
    "national_outline",
    "layer_coverage_audit",
    "matched_markets",
    "border_lines",
]


def test_results_are_unchanged_with_small_blocks_and_broadcast_disabled(small):
    expected = small.results(JOBS)
    session = small.spark.newSession()
    with pytest.MonkeyPatch.context() as patch:
        for name, value in as_if_large(patch).items():
            session.conf.set(name, value)
        actual = Dataset(session, small.jts, small.folder).results(JOBS)
    assert_same_rows(actual.pop("national_outline"), expected["national_outline"])
    for job, result in actual.items():
        # Splitting a geometry leaves extra vertices at the cuts, so compare its measurements instead of its WKT.
        columns = [name for name in result.column_names if name != "wkt"]
        assert_same_rows(
            result.select(columns), expected[job].select(columns), rtol=1e-6, atol=1e-2
        )
        assert all(
            small.jts.read(row["wkt"]).isValid()
            for row in result.to_pylist()
            if row.get("wkt")
        )
