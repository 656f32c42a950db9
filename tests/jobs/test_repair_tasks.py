"""Test that the census repair's partition count scales with the input size."""

from tests.support.datasets import assert_same_rows
from tests.support.plans import record_shuffles


def test_repair_partitions_by_area_with_bounded_task_size(small, monkeypatch):
    expected = small.result("census_repair_2021")
    shuffles = record_shuffles(monkeypatch)
    monkeypatch.setattr("arealis.runtime.MAX_TASK_VALUES", expected.num_rows)
    assert_same_rows(small.run("census_repair_2021").toArrow(), expected)
    assert not [
        keys for keys, _ in shuffles if keys in (["oa11cd", "slot"], ["geo_id", "slot"])
    ]
    assert (
        max(num_partitions for keys, num_partitions in shuffles if keys == ["oa11cd"])
        > 8
    )
