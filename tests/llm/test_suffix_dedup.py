import re
from collections import Counter

import pytest

from arealis.llm.suffix_dedup import run_prefix_doubling, remove_repeated_bytes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    spans_to_tuples,
    collect_rows,
)


def reference_suffix_dedup(rows, threshold):
    """Yield the id, size in bytes, removed byte ranges and remaining bytes of each row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        raw[i : i + threshold]
        for _, raw in encoded_rows
        for i in range(len(raw) - threshold + 1)
    )
    for doc_id, raw in encoded_rows:
        removal_mask = bytearray(len(raw))
        for i in (i for i in range(len(raw)) if counts[raw[i : i + threshold]] > 1):
            removal_mask[i : i + threshold] = b"x" * threshold
        kept_bytes = bytes(
            byte for byte, is_removed in zip(raw, removal_mask) if not is_removed
        )
        yield doc_id, len(raw), [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], kept_bytes


def prose_corpus():
    generator = TextGenerator(12)
    base = generator.prose(60)
    footer = generator.prose(3)
    texts = [
        base,
        base,
        *(generator.edited(base, 8) for _ in range(5)),
        f"{generator.prose(2000)}{base[500:900]}",
    ]
    texts += [
        f"{generator.prose(2)} {footer} {generator.prose(i % 2)}" for i in range(40)
    ]
    for size in (198, 199, 200, 201, 202, 260, 399):
        passage = "".join(generator.choices("abcdefgh ", k=size))
        texts += [
            f"{generator.prose(2)}[{passage}]",
            f"{passage})",
            generator.prose(9).join([passage[::-1]] * 2),
        ]
    texts += [
        "z" * 200,
        "y" * 201,
        "ha " * 67,
        "ho " * 68,
        "For " * 900 + "x" + "For " * 30,
        "é" * 300 + "è",
    ]
    texts += ["é" + base[:300] + "è", "ã" + base[:300] + "é"]
    return [
        *enumerate(texts),
        (None, base[1000:1500]),
        (0, generator.prose(9)),
        *[(500, generator.prose(9))] * 2,
        *EDGE_CASE_ROWS,
    ]


def dense_corpus():
    generator = TextGenerator(13)
    return [
        (
            i,
            "".join(
                generator.choices(
                    ["a", "b", "aaaa", "abab"], k=generator.randrange(150)
                )
            ),
        )
        for i in range(40)
    ]


@pytest.mark.parametrize(
    ("corpus", "threshold"), [(prose_corpus, 200), (dense_corpus, 24)]
)
def test_remove_repeated_bytes_matches_reference(spark, corpus, threshold):
    result = collect_rows(
        remove_repeated_bytes(
            make_documents_df(spark, corpus(), clashing=True), threshold
        )
    )
    actual = [
        (
            row["doc_id"],
            row["n_bytes"],
            spans_to_tuples(row["removed"]),
            row["kept_bytes"],
        )
        for row in result
    ]
    assert sorted(actual, key=str) == sorted(
        reference_suffix_dedup(corpus(), threshold), key=str
    )
    assert all(
        row["text"] == row["kept_bytes"].decode(errors="replace") for row in result
    )


def test_prefix_doubling_finds_repeats_when_every_position_is_an_anchor(spark):
    texts = [text for _, text in dense_corpus()[:6]]
    suffixes = [
        (doc_id, 0, i, i, i + 1, ord(char))
        for doc_id, text in enumerate(texts)
        for i, char in enumerate(text)
    ]
    suffixes_df = spark.createDataFrame(
        suffixes, "doc long, variant int, number int, start int, end int, rank long"
    )
    windows = {
        (doc_id, i): text[i : i + 16]
        for doc_id, text in enumerate(texts)
        for i in range(len(text) - 15)
    }
    counts = Counter(windows.values())
    ranks = {
        (row["doc"], row["start"]): row["rank"]
        for row in collect_rows(run_prefix_doubling(suffixes_df, 16))
    }
    assert set(ranks) == {
        position for position, window in windows.items() if counts[window] > 1
    }
    assert [windows[position] for position in sorted(ranks, key=ranks.get)] == sorted(
        windows[position] for position in ranks
    )


def test_empty_table(spark):
    assert collect_rows(remove_repeated_bytes(make_documents_df(spark, []))) == []
