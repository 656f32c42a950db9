"""Test that streaming ingestion of the exports shuffles each row only once."""

from arealis.operators.joins import distinct_new_rows
from tests.support.plans import record_shuffles, get_planned_shuffles


def test_each_batch_is_shuffled_once_by_export_time(small, monkeypatch):
    monkeypatch.setattr("arealis.runtime.MAX_TASK_VALUES", 10_000)
    shuffles = record_shuffles(monkeypatch)
    small.run("stream_distinct_sessions")
    assert {keys[0] for keys, _ in shuffles} - {"row_hash"} == {"exported_at"}


def test_distinct_new_rows_handles_hash_collisions_and_bounds_task_size(
    spark, monkeypatch
):
    monkeypatch.setattr("arealis.runtime.MAX_TASK_VALUES", 4)
    # Spark's hash functions skip nulls, so (1, null) and (null, 1) collide.
    incoming_df = spark.createDataFrame(
        [(1, None), (1, None), (2, 2), (None, None), (3, 3)], "a int, b int"
    )
    existing_df = spark.createDataFrame(
        [(None, 1), (2, 2), (None, None), *((n, n) for n in range(9, 99))],
        incoming_df.schema,
    )
    actual = distinct_new_rows(incoming_df, existing_df, ["b"])
    assert get_planned_shuffles(actual)[0] == (["b", "a"], 4)
    assert sorted(actual.collect()) == [(1, None), (3, 3)]
