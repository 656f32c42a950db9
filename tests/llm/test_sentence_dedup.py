import re

from arealis.llm.sentence_dedup import remove_repeated_sentences
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    lower,
    spans_to_tuples,
    collect_rows,
    words,
)


def reference_split_sentences(text):
    sentences = []
    for line in (text or "").split("\n"):
        sentences.append([])
        for word in words(line):
            sentences[-1].append(word)
            sentences += [[]] if re.search(r"""[.!?]["')\]]?$""", word) else []
    return [sentence for sentence in sentences if sentence]


def reference_sentence_dedup(rows):
    """Return each document's sentences after deduplication, checking every span of up to 45 sentences."""
    seen, retained_by_doc = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        sentences, duplicate_indices = reference_split_sentences(text), set()
        keys = [lower(" ".join(sentence)) for sentence in sentences]
        for start in range(len(sentences)):
            n_words = 0
            for end in range(start + 1, min(start + 45, len(sentences)) + 1):
                n_words += len(sentences[end - 1])
                if (end - start >= 3 and n_words >= 20) or n_words >= 40:
                    duplicate_indices |= (
                        set(range(start, end))
                        if tuple(keys[start:end]) in seen
                        else set()
                    )
                    seen.add(tuple(keys[start:end]))
        retained_by_doc[doc_id] = [
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        ]
    return retained_by_doc


def test_remove_repeated_sentences_matches_reference(spark):
    generator = TextGenerator(1)
    passages = [generator.prose(n) for n in (1, 2, 3, 4, 6, 9, 12)] + [
        " ".join(generator.words(n)) + "." for n in (45, 90)
    ]
    rows = [
        (
            i,
            f"{generator.prose(5)} {generator.choice(passages)}\n{generator.prose(i % 3)}",
        )
        for i in range(150, 0, -1)
    ]
    rows += [(200 + i, rows[0][1]) for i in range(60)] + [
        (300, generator.edited(rows[1][1], 1)),
        (301, "No way. " * 50),
    ]
    rows += [
        (302, f"{generator.prose(3000)} {passages[5]}"),
        (None, passages[6]),
        (-5, passages[4]),
        *[rows[2]] * 2,
    ]
    rows += [
        (400 + i, f"{generator.words(1)[0]} {passages[-1]}") for i in range(3)
    ] + EDGE_CASE_ROWS
    expected = reference_sentence_dedup(rows)
    original_texts = dict(rows)
    result = collect_rows(
        remove_repeated_sentences(make_documents_df(spark, rows, clashing=True))
    )
    assert len(result) == len(rows)
    for row in result:
        text = original_texts[row["doc_id"]] or ""
        expected_sentences = expected[row["doc_id"]]
        assert (
            reference_split_sentences(row["text"]) == expected_sentences
            and row["doc"] == row["dotted.name"] == "extra"
        )
        assert (
            row["n_sentences"]
            == len(reference_split_sentences(text))
            == row["n_removed_sentences"] + len(expected_sentences)
        )
        assert row["removed"] or row["text"] == text
        for start, end in reversed(spans_to_tuples(row["removed"])):
            text = text[:start] + text[end:]
        assert words(text) == words(row["text"])


def test_dedup_preserves_line_breaks_and_ignores_case_and_whitespace(spark):
    rows = [
        (1, "A b. C d."),
        (2, "Éh x. a  B. c d.\nNext."),
        (3, "A b. Other. C d."),
        (3, "Same id. Other text."),
    ]
    result_df = remove_repeated_sentences(
        make_documents_df(spark, rows), span_sentences=2, min_words=1
    )
    assert sorted(
        (row["doc_id"], row["text"], spans_to_tuples(row["removed"]))
        for row in collect_rows(result_df)
    ) == [
        (1, "A b. C d.", []),
        (2, "Éh x.\nNext.", [(6, 16)]),
        (3, "A b. Other. C d.", []),
        (3, "Same id. Other text.", []),
    ]


def test_long_sentences_are_never_partially_removed(spark):
    rows = []
    for n_words in (50, 51, 5_000):
        shared_text = " ".join(
            f"w{n_words}-{word_index}" for word_index in range(n_words - 2)
        )
        rows += [
            (len(rows) + i, f"{first_word} {shared_text} end.")
            for i, first_word in enumerate(["One", "Another", "One"])
        ]
    result = collect_rows(remove_repeated_sentences(make_documents_df(spark, rows)))
    assert {row["n_sentences"] for row in result} == {1}
    assert {row["doc_id"]: row["text"] for row in result} == {
        i: "" if i % 3 == 2 else text for i, text in rows
    }


def test_empty_table(spark):
    assert collect_rows(remove_repeated_sentences(make_documents_df(spark, []))) == []
