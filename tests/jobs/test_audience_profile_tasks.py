"""Tests that the audience profile is partitioned by view, so each task holds only its own views' aggregates."""

from tests.support.plans import get_planned_shuffles


def test_shuffles_visits_by_view_without_reshuffling_aggregates(small, monkeypatch):
    monkeypatch.setattr("arealis.runtime.MAX_TASK_VALUES", 200)
    [(shuffle_keys, n_partitions)] = get_planned_shuffles(
        small.run("view_audience_profile")
    )
    assert shuffle_keys == ["view_id"] and n_partitions > 1
