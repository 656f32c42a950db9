import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arealis.llm.decontamination import find_benchmark_contamination
from arealis.llm.kernels.arrays import Spans, sizes_to_bounds
from arealis.llm.kernels.automaton import AhoCorasickAutomaton
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    lower,
    spans_to_tuples,
    collect_rows,
)


def split(text):
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def reference_contamination(text, items, window_words=10):
    doc_words = [match[0] for match in split(text)]
    hit_positions = set()
    matched_ids = set()
    for item_id, *item_texts in items:
        for item_words in (
            [match[0] for match in split(item_text)] for item_text in item_texts
        ):
            width = min(len(item_words), window_words)
            windows = {
                tuple(item_words[i : i + width])
                for i in range(len(item_words) - width + 1)
                if width
            }
            for start in (
                i
                for i in range(len(doc_words))
                if tuple(doc_words[i : i + width]) in windows
            ):
                hit_positions = hit_positions | set(range(start, start + width))
                matched_ids = matched_ids | {item_id}
    return len(doc_words), hit_positions, sorted(matched_ids - {None})


@pytest.mark.parametrize("window_words", [10, 3, 1])
def test_matches_brute_force(spark, window_words):
    generator = TextGenerator(7)
    items = [(i, generator.prose(3), " ".join(generator.words(i))) for i in range(12)]
    items += [
        (20, items[0][1], None),
        (21, "?!", ""),
        (None, "nameless item", None),
        (22, "ha " * 12, None),
        items[3],
    ]
    leaks = [
        generator.edited(generator.choice(items[:12])[1], i % 3) for i in range(60)
    ]
    rows = [
        (i, f"{generator.prose(3)} {leak} {generator.prose(2)}")
        for i, leak in enumerate(leaks)
    ]
    rows += [
        (70, items[4][1].upper().replace(" ", " -- ")),
        (71, "ha, " * 30),
        (72, "a nameless"),
        (73, "item"),
    ]
    rows += [
        (74, f"{generator.prose(2000)} {items[5][2]}"),
        (None, "Nameless_item!"),
        rows[0],
        *EDGE_CASE_ROWS,
    ]
    benchmark_df = spark.createDataFrame(
        items, "item_id long, question string, answer string"
    )
    docs_df = make_documents_df(spark, rows, clashing=True)
    result = collect_rows(
        find_benchmark_contamination(
            docs_df, benchmark_df, ["question", "answer"], window_words
        )
    )
    assert len(result) == len(rows)
    for row in result:
        n_words, hit_positions, item_ids = reference_contamination(
            row["text"], items, window_words
        )
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert {
            i
            for start, end in spans_to_tuples(row["hit_words"])
            for i in range(start, end)
        } == hit_positions
        word_matches = split(row["text"])
        assert spans_to_tuples(row["hit_spans"]) == [
            (word_matches[a].start(), word_matches[b - 1].end())
            for a, b in spans_to_tuples(row["hit_words"])
        ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 2), min_size=1, max_size=6), max_size=8),
    st.lists(st.integers(0, 2)),
)
def test_automaton_finds_all_pattern_occurrences(patterns, text):
    patterns, text = [[2], *patterns], text * 9
    bounds = sizes_to_bounds([len(pattern) for pattern in patterns])
    automaton, end_states = AhoCorasickAutomaton.build(
        np.concatenate(patterns), Spans(bounds[:-1], bounds[1:], bounds)
    )
    assert sorted(
        map(tuple, automaton.matches(np.array(text, np.int64), 6).T)
    ) == sorted(
        {
            (i, state)
            for pattern, state in zip(patterns, end_states)
            for i in range(len(text))
            if text[: i + 1][-len(pattern) :] == pattern
        }
    )


def test_20_mb_benchmark_uses_single_scan_without_shuffle(spark):
    vocabulary = np.array([f"word{number:06d}" for number in range(50_000)])
    texts = [
        " ".join(item)
        for item in np.random.default_rng(3).choice(vocabulary, (50_000, 40)).tolist()
    ]
    benchmark_df = spark.createDataFrame(
        pa.table({"item_id": [f"q{i}" for i in range(len(texts))], "text": texts})
    )
    rows = [(1, f"{texts[-1]} and {texts[7][: 11 * 12]}"), (2, texts[8][: 11 * 9])]
    result_df = find_benchmark_contamination(
        make_documents_df(spark, rows), benchmark_df
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        sum(map(len, texts)) > 20 << 20
        and "Exchange" not in plan
        and plan.count("ArrowEvalPython") == 1
    )
    assert [(row["n_hit"], row["item_ids"]) for row in collect_rows(result_df)] == [
        (52, ["q49999", "q7"]),
        (0, []),
    ]
    with pytest.raises(ValueError, match="more than 100"):
        find_benchmark_contamination(
            make_documents_df(spark, rows),
            benchmark_df.limit(1),
            max_benchmark_bytes=100,
        )


def test_empty_tables(spark):
    benchmark_df = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert (
        collect_rows(
            find_benchmark_contamination(make_documents_df(spark, []), benchmark_df)
        )
        == []
    )
    assert {
        row["n_hit"]
        for row in collect_rows(
            find_benchmark_contamination(
                make_documents_df(spark, EDGE_CASE_ROWS), benchmark_df.limit(0)
            )
        )
    } == {0}
