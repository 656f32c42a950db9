import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, expr, lit, spark_partition_id, xxhash64

from arealis.llm.mixing import (
    earliest_deadline_first,
    mix_sources,
    pfair_schedule,
    temperature_weights,
    weights_to_integer_shares,
)
from tests.llm.corpus import make_documents_df, collect_rows


def reference_schedule(shares, n_slots):
    """Compute the earliest-deadline-first schedule by checking every source's next block in each slot."""
    weights = [Fraction(share, sum(shares)) for share in shares]
    block_counts = Counter()
    rows = []
    for slot in range(n_slots):
        windows = [
            (math.ceil((block_counts[i] + 1) / w), i, math.floor(block_counts[i] / w))
            for i, w in enumerate(weights)
        ]
        deadline, index, release = min(
            window for window in windows if window[2] <= slot
        )
        rows.append((slot, index, block_counts[index], release, deadline))
        block_counts[index] += 1
        assert all(
            abs(block_counts[i] - (slot + 1) * weight) < 1
            for i, weight in enumerate(weights)
        )
    return rows


@settings(deadline=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=9))
def test_schedule_from_any_start_slot_matches_full_schedule(shares):
    expected = reference_schedule(shares, 200)
    for start in range(190):
        assert (
            list(earliest_deadline_first(shares, start, start + 10))
            == expected[start : start + 10]
        )


def test_integer_shares_preserve_exact_weight_ratios():
    assert weights_to_integer_shares([0.5, 0.35, 0.15]) == [10, 7, 3]
    assert weights_to_integer_shares([4, 4, 4]) == [1, 1, 1]
    assert weights_to_integer_shares([1, 1e-30]) == [10**30, 1]


def test_long_schedule_stays_within_one_block_of_irrational_weights(spark):
    weights = np.array([2**0.5, 3**0.5, 1, 1e-4])
    n_slots = 300_000
    schedule_df = pfair_schedule(
        spark, weights_to_integer_shares(weights), n_slots
    ).withColumn("task", spark_partition_id())
    table = schedule_df.toArrow().sort_by("slot")
    assert (
        table["slot"].to_pylist() == list(range(n_slots))
        and len(table["task"].unique()) > 4
    )
    cumulative_counts = np.cumsum(
        table["index"].to_numpy()[:, None] == np.arange(len(weights)), axis=0
    )
    assert (
        np.abs(
            cumulative_counts
            - np.outer(np.arange(1, n_slots + 1), weights / weights.sum())
        ).max()
        < 1
    )


def make_corpus(spark):
    sources = ["web"] * 400 + ["books"] * 30 + [None] * 7 + ["unwanted"] * 5
    return make_documents_df(
        spark, [(i, None) for i in range(len(sources))], clashing=True, source=sources
    )


def test_every_prefix_of_mixture_matches_weights(spark):
    weights = {"web": 0.5, "books": 0.3, None: 0.2}
    rows = collect_rows(
        mix_sources(
            make_corpus(spark), weights | {"absent": 9}, block_docs=4, n_blocks=103
        )
    )
    sampled_rows = sorted(
        (row for row in rows if row["position"] is not None),
        key=lambda row: row["position"],
    )
    assert [row["position"] for row in sampled_rows] == list(range(412))
    assert {row["doc_id"] for row in rows} == set(range(442)) and {
        row["row"] for row in rows
    } == {"extra"}
    block_counts = Counter()
    for slot, row in enumerate(sampled_rows[::4]):
        assert (
            row["release"] <= row["slot"] == slot < row["deadline"]
            and row["block"] == block_counts[row["source"]]
        )
        assert {
            block_row["source"] for block_row in sampled_rows[4 * slot : 4 * slot + 4]
        } == {row["source"]}
        block_counts[row["source"]] += 1
        assert all(
            abs(block_counts[source] - (slot + 1) * weight) < 1
            for source, weight in weights.items()
        )
    sample_counts = {
        source: Counter(
            row["doc_id"] for row in sampled_rows if row["source"] == source
        )
        for source in weights
    }
    assert [set(counts.values()) for counts in sample_counts.values()] == [
        {1},
        {4, 5},
        {11, 12},
    ]


def test_positions_match_reference(spark):
    docs_df = make_corpus(spark)
    weights = {"books": 3, "web": 5, None: 2}
    shuffled_rows = collect_rows(docs_df.orderBy(xxhash64("doc_id", lit(7))))
    queues = [
        [row["doc_id"] for row in shuffled_rows if row["source"] == source]
        for source in weights
    ]
    expected = [
        (4 * slot + offset, queues[index][(4 * block + offset) % len(queues[index])])
        for slot, index, block, *_ in reference_schedule(list(weights.values()), 60)
        for offset in range(4)
    ]
    mixed_df = mix_sources(docs_df, weights, block_docs=4, n_blocks=60, seed=7).where(
        "position is not null"
    )
    assert (
        sorted((row["position"], row["doc_id"]) for row in collect_rows(mixed_df))
        == expected
    )


def test_order_depends_on_seed_but_not_partitioning(spark, monkeypatch):
    def collect_positions(docs_df, seed):
        mixed_df = mix_sources(docs_df, temperature_weights(docs_df), seed=seed)
        return {(row["doc_id"], row["position"]) for row in collect_rows(mixed_df)}

    baseline = collect_positions(make_corpus(spark), 0)
    monkeypatch.setattr("arealis.llm.mixing.MAX_CELL_ROWS", 3)
    monkeypatch.setattr("arealis.llm.mixing.STRETCH_SLOTS", 3)
    assert (
        baseline
        == collect_positions(make_corpus(spark).repartition(5), 0)
        != collect_positions(make_corpus(spark), 1)
    )


def test_null_and_duplicate_ids_get_distinct_positions(spark):
    docs_df = make_documents_df(
        spark, [(None, ""), (None, "x" * 10**6), (1, "a"), (1, "a")], source=["s"] * 4
    )
    assert sorted(
        row["position"]
        for row in collect_rows(mix_sources(docs_df, {"s": 1}, block_docs=2))
    ) == [0, 1, 2, 3]


def test_positions_of_duplicate_ids_are_independent_of_input_order(spark):
    def collect_texts_by_position(rows):
        docs_df = make_documents_df(spark, rows, source=["s"] * len(rows)).withColumn(
            "tags", expr("map('k', 1)")
        )
        return {
            row["position"]: row["text"]
            for row in collect_rows(mix_sources(docs_df, {"s": 1}, block_docs=2))
        }

    rows = [(1, text) for text in "abcdef"]
    assert collect_texts_by_position(rows) == collect_texts_by_position(rows[::-1])


def test_rows_with_null_ids_are_shuffled_by_seed(spark):
    docs_df = make_documents_df(
        spark, [(None, f"text {i}") for i in range(40)], source=["s"] * 40
    )
    mixtures = [
        collect_rows(mix_sources(docs_df, {"s": 1}, seed=seed).orderBy("position"))
        for seed in (0, 1)
    ]
    first, second = ([row["text"] for row in mixture] for mixture in mixtures)
    assert first != second and sorted(first) == sorted(second) == sorted(
        f"text {i}" for i in range(40)
    )


def test_sample_counts_match_weights_with_thousands_of_sources(spark):
    sources = [f"site{i}" for i in range(12_000)] + ["web"] * 6_000
    docs_df = make_documents_df(
        spark, [(i, None) for i in range(len(sources))], source=sources
    )
    grouped_by_source = mix_sources(
        docs_df, temperature_weights(docs_df), block_docs=1
    ).groupBy("source", "weight")
    counts = collect_rows(grouped_by_source.agg(count("position").alias("n")))
    assert len(counts) == 12_001 and all(
        abs(row["n"] - row["weight"] * len(sources)) < 1 for row in counts
    )


def test_empty_table_empty_weights_and_negative_weights(spark):
    assert (
        collect_rows(mix_sources(make_documents_df(spark, [], source=[]), {"web": 1}))
        == []
    )
    assert {
        row["position"] for row in collect_rows(mix_sources(make_corpus(spark), {}))
    } == {None}
    with pytest.raises(ValueError):
        mix_sources(make_corpus(spark), {"web": -1})
