import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from arealis.llm.quality_classifier import (
    HASH_BITS,
    MARGIN_LOG_ODDS,
    QualityModel,
    log_count_ratios,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    lower,
    collect_rows,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def make_corpus():
    """Generate prose documents, with synthetic low-quality text at every fourth id."""
    generator = TextGenerator(10)
    corruptions = [
        " | ".join,
        "!! ".join,
        lambda words: " ".join(words).upper(),
        lambda words: f"{words[0]} " * len(words),
    ]
    return [
        (
            i,
            (
                generator.prose(12)
                if i % 4
                else generator.choice(corruptions)(generator.words(70))
            ),
        )
        for i in range(400)
    ]


def ngrams(text):
    def classify_char(char):
        return char.isascii() and (
            "A" if char.isupper() else "0" if char.isdigit() else not char.isalpha()
        )

    tokens = re.findall(
        r"[0-9A-Za-z\x80-\U0010ffff]+|[^0-9A-Za-z\x80-\U0010ffff\x20\x09-\x0D]+",
        text or "",
    )
    padded_tokens = [None, None, *map(lower, tokens)]
    shapes = [None, None] + [
        (classify_char(token[0]), classify_char(token[-1]), c == b, c == a)
        for token, a, b, c in zip(tokens, *get_trigram_slices(padded_tokens))
    ]
    return {
        *padded_tokens[2:],
        *zip(padded_tokens[1:], padded_tokens[2:]),
        *zip(*get_trigram_slices(shapes)),
    }


def get_trigram_slices(items):
    return items, items[1:], items[2:]


def train_reference_classifier(examples):
    """Train a reference model and return a function that computes the margin of a text.

    The model matches ``QualityModel``, but stores unhashed n-grams in dictionaries and trains for many more epochs.
    """
    training_set = [(ngrams(text), 2 * label - 1) for text, label in examples]
    pos_counts, neg_counts = (
        Counter(
            gram for grams, sign in training_set if sign == class_sign for gram in grams
        )
        for class_sign in (1, -1)
    )
    normaliser = (neg_counts.total() + 2**HASH_BITS) / (
        pos_counts.total() + 2**HASH_BITS
    )
    squared_ratios = {
        gram: math.log((pos_counts[gram] + 1) / (neg_counts[gram] + 1) * normaliser)
        ** 2
        for gram in pos_counts + neg_counts
    }
    weights, bias, duals = defaultdict(float), 0.0, [0.0] * len(training_set)
    for i, (grams, sign) in list(enumerate(training_set)) * 100:
        slack = 1 - sign * (sum(weights[gram] for gram in grams) + bias)
        step = (
            min(
                max(
                    duals[i]
                    + slack / (sum(squared_ratios[gram] for gram in grams) + 1),
                    0,
                ),
                1,
            )
            - duals[i]
        )
        weights |= {
            gram: weights[gram] + step * sign * squared_ratios[gram] for gram in grams
        }
        bias, duals[i] = bias + step * sign, duals[i] + step
    return lambda text: sum(weights[gram] for gram in ngrams(text)) + bias


def test_scores_match_reference(spark):
    rows = [*make_corpus()[:100], *EDGE_CASE_ROWS]
    label_rows = [(i, int(i % 4 > 0)) for i in range(60)]
    margin_fn = train_reference_classifier(
        [(rows[i][1], label) for i, label in label_rows]
    )
    docs_df = make_documents_df(spark, rows)
    for row in collect_rows(
        QualityModel.fit(docs_df, labels(spark, label_rows)).score(docs_df)
    ):
        assert row["score"] == pytest.approx(
            1 / (1 + math.exp(-MARGIN_LOG_ODDS * margin_fn(row["text"]))), abs=0.02
        )


def test_log_count_ratios_match_known_values():
    ratios = log_count_ratios(
        np.array([0, 0, 1, 1]), np.array([True, True, True, False]), 2
    )
    assert ratios == pytest.approx(
        [math.log(3 / 5 / (1 / 3)), math.log(2 / 5 / (2 / 3))]
    )


def test_held_out_accuracy_and_edge_case_rows(spark):
    rows = [
        *make_corpus(),
        *EDGE_CASE_ROWS,
        (None, TextGenerator(11).prose(9000)),
        make_corpus()[1],
        (5000, make_corpus()[1][1]),
    ]
    docs_df = make_documents_df(spark, rows, clashing=True)
    label_rows = [(i, int(i % 4 > 0)) for i in range(240)] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 0),
        (7777, 1),
        (9001, 0),
    ]
    model = QualityModel.fit(docs_df, labels(spark, label_rows))
    assert np.array_equal(
        model.weights,
        QualityModel.fit(
            docs_df.repartition(4), labels(spark, label_rows[::-1])
        ).weights,
    )

    result = collect_rows(model.score(docs_df))
    scores = {row["doc_id"]: row["score"] for row in result}
    assert len(result) == len(rows) and scores[5000] == scores[1]
    assert scores[9001] == scores[9002] and scores[None] > 0.5
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in result
    )
    assert sum((scores[i] >= 0.5) == (i % 4 > 0) for i in range(240, 400)) >= 0.97 * 160


def test_training_sample_respects_size_limits(spark):
    docs_df = make_documents_df(spark, make_corpus())
    labels_df = labels(spark, [(i, int(i % 4 > 0)) for i in range(400)])
    assert (
        0
        < np.count_nonzero(
            QualityModel.fit(docs_df, labels_df, max_examples=20).weights
        )
        < 20 * 300
    )
    assert not QualityModel.fit(docs_df, labels_df, max_text_bytes=0).weights.any()


def test_single_class_empty_labels_and_empty_documents(spark):
    docs_df = make_documents_df(spark, make_corpus()[:3])
    for label_rows, expected_class in (([(0, 0)], 0), ([(0, 1)], 1)):
        scored_df = QualityModel.fit(docs_df, labels(spark, label_rows)).score(docs_df)
        assert {row["predicted"] for row in collect_rows(scored_df)} == {expected_class}
    untrained_model = QualityModel.fit(make_documents_df(spark, []), labels(spark, []))
    assert {row["score"] for row in collect_rows(untrained_model.score(docs_df))} == {
        0.5
    }
    assert collect_rows(untrained_model.score(make_documents_df(spark, []))) == []
