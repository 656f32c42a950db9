"""Test that the partition count of the census fact aggregation scales with input size."""

from tests.support.datasets import assert_same_rows
from tests.support.plans import record_shuffles


def test_aggregation_shuffles_by_geo_id_into_bounded_partitions(small, monkeypatch):
    expected = small.result("census_facts_2021")
    shuffles = record_shuffles(monkeypatch)
    monkeypatch.setattr("arealis.runtime.MAX_TASK_VALUES", expected.num_rows // 2)
    assert_same_rows(small.run("census_facts_2021").toArrow(), expected)
    assert not [keys for keys, _ in shuffles if "slot" in keys]
    assert (
        max(n_partitions for keys, n_partitions in shuffles if keys == ["geo_id"]) > 8
    )
