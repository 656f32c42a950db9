import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arealis.llm.kernels.maximal_pairs import find_periodic_runs
from arealis.llm.periodic_runs import collapse_periodic_runs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    spans_to_tuples,
    collect_rows,
    words,
)


def reference_periodic_runs(sequence, min_length=12):
    """Return ``(start, length, period)`` for every run by trying each period in ascending order."""
    codes = np.unique(np.array(sequence, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(codes) // 2 + 1):
        match_mask = np.concatenate(
            [[False], codes[period:] == codes[:-period], [False]]
        )
        for start, end in np.flatnonzero(np.diff(match_mask)).reshape(-1, 2).tolist():
            if end - start + period >= max(min_length, 2 * period):
                periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def collapse_runs(sequence, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(sequence) if i not in dropped_indices]


def runs_to_tuples(row):
    return [tuple(run.values()) for run in row["runs"]]


def fibonacci_words(n):
    previous, current = ["a"], ["a", "b"]
    while len(current) < n:
        previous, current = current, current + previous
    return current


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=7), st.integers(1, 5)),
        max_size=8,
    ),
    st.integers(1, 14),
)
def test_find_periodic_runs_matches_reference(parts, min_length):
    sequence = [symbol for part, n_repeats in parts for symbol in part * n_repeats]
    runs = find_periodic_runs(np.array(sequence, np.int64), min_length)
    assert [
        (start, length, period) for start, period, length in runs.tolist()
    ] == reference_periodic_runs(sequence, min_length)


def test_collapse_periodic_runs_matches_reference(spark):
    generator = TextGenerator(30)
    periodic_texts = [
        generator.choice(" \n\t").join(
            generator.words(generator.randint(1, 20)) * generator.randint(1, 9)
        )
        for _ in range(150)
    ]
    rows = [
        (
            i,
            f"{generator.prose(i % 4)} {periodic_text}\n{generator.prose(i % 3)} {periodic_text[:i]}",
        )
        for i, periodic_text in enumerate(periodic_texts)
    ]
    tabular_text = " ".join(f"row{i % 40} " + "0 " * (8 + i % 9) for i in range(120))
    rows += [
        (200, " ".join(fibonacci_words(900))),
        (201, tabular_text),
        (None, "ha " * 12),
        (202, "ha " * 11),
        (203, "ha"),
    ]
    rows += [rows[5], rows[5], *EDGE_CASE_ROWS]
    result = collect_rows(
        collapse_periodic_runs(
            make_documents_df(spark, rows, clashing=True, runs=["extra"] * len(rows))
        )
    )
    assert len(result) == len(rows) and sum(len(row["runs"]) for row in result) > 300
    for row, (_, text) in zip(result, rows):
        input_words = words(text)
        assert (
            runs_to_tuples(row) == reference_periodic_runs(input_words)
            and row["doc"] == row["dotted.name"] == "extra"
        )
        assert words(row["text"]) == collapse_runs(input_words, runs_to_tuples(row))
        assert (
            row["n_words"]
            == len(input_words)
            == row["n_dropped_words"] + len(words(row["text"]))
        )
        for start, end in reversed(spans_to_tuples(row["removed"])):
            text = text[:start] + text[end:]
        assert row["text"] == (text or "")


def test_collapses_repeated_phrase_to_one_period(spark):
    rows = [
        (1, "Né: buy now buy  now buy now buy\nThe end"),
        (2, "Buy now buy now buy"),
        (3, "a b c a b c"),
    ]
    result = collect_rows(
        collapse_periodic_runs(
            make_documents_df(spark, rows), min_words=5, min_repeats=2.5
        )
    )
    assert [
        (row["text"], runs_to_tuples(row), spans_to_tuples(row["removed"]))
        for row in result
    ] == [
        ("Né: buy now\nThe end", [(1, 7, 2)], [(11, 32)]),
        ("Buy now buy now buy", [], []),
        ("a b c a b c", [], []),
    ]


def test_very_long_texts(spark):
    long_pattern = [f"w{i}" for i in range(30_000)]
    tabular_text = " ".join(f"row{i} " + "0 " * 12 for i in range(5_000))
    rows = [
        (1, "x " * 200_000),
        (2, " ".join(["start", *long_pattern * 3])),
        (3, tabular_text),
    ]
    result = collect_rows(collapse_periodic_runs(make_documents_df(spark, rows)))
    assert [runs_to_tuples(row) for row in result[:2]] == [
        [(0, 200_000, 1)],
        [(1, 90_000, 30_000)],
    ]
    assert runs_to_tuples(result[2]) == [(13 * i + 1, 12, 1) for i in range(5_000)]


def test_empty_table_and_invalid_min_repeats(spark):
    assert collect_rows(collapse_periodic_runs(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="two periods"):
        collapse_periodic_runs(make_documents_df(spark, []), min_repeats=1.5)
