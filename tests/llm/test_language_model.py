import math
from collections import Counter

import pytest

from arealis.llm.language_model import (
    PRIOR_POWER,
    PRIOR_SCALE,
    STEPS_PER_DECADE,
    TrigramModel,
    score,
    train_trigram_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    lower,
    collect_rows,
    words,
)

START, END = "<start> ", "<end> "


def get_trigrams(text):
    tokens = [START, START, *words(lower(text)), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceLanguageModel:
    def __init__(self, texts):
        trigrams = [trigram for text in texts for trigram in get_trigrams(text)]
        self.counts = Counter(
            trigram[start:] for trigram in trigrams for start in range(3)
        )
        self.contexts = Counter(
            trigram[start:2] for trigram in trigrams for start in range(2)
        )
        self.n_tokens = len(trigrams)
        self.known = {w for _, _, w in trigrams}

    def unigram(self, w):
        return (self.counts[(w,)] + 0.1) / (self.n_tokens + 0.1 * (len(self.known) + 1))

    def chance(self, u, v, w):
        probability = self.unigram(w)
        n_u = self.contexts[(u,)]
        n_v = self.contexts[(v,)]
        for context, expected_count in (
            ((v,), n_v),
            ((u, v), n_u * n_v / self.n_tokens),
        ):
            prior = PRIOR_SCALE * max(expected_count, 1) ** PRIOR_POWER
            probability = (self.counts[(*context, w)] + prior * probability) / (
                self.contexts[context] + prior
            )
        return probability


def generate_texts(seed, n):
    generator = TextGenerator(seed)
    phrases = [" ".join(TextGenerator(k).words(3)) for k in range(30)] + ["of the"] * 10
    return [
        " ".join(
            generator.choices(phrases, k=generator.randint(1, 60)) + generator.words(2)
        )
        for _ in range(n)
    ]


def test_probabilities_sum_to_one_in_any_context():
    model = ReferenceLanguageModel(generate_texts(0, 30) + [""])
    for context in [
        (START, START),
        (START, "of"),
        ("of", "the"),
        ("new", "the"),
        ("the", "new"),
    ]:
        assert sum(
            model.chance(*context, w) for w in [*model.known, "new"]
        ) == pytest.approx(1)


def test_saved_model_scores_match_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("arealis.llm.language_model.MAX_BIGRAM_TOKENS", 60)
    training_rows = [
        *enumerate(generate_texts(1, 200)),
        *[(None, "the same row")] * 100,
        (500, " ".join(generate_texts(2, 300))),
        *EDGE_CASE_ROWS,
    ]
    model = train_trigram_model(
        make_documents_df(spark, training_rows, clashing=True),
        str(tmp_path / "model"),
        waves=2,
    )
    assert model.hot_spreads.max() > model.n_shards > model.hot_spreads.min()
    with pytest.raises(FileExistsError):
        train_trigram_model(
            make_documents_df(spark, training_rows), str(tmp_path / "model")
        )

    rows = [
        *training_rows,
        *enumerate(generate_texts(3, 50), 1000),
        (2000, "never seen words OF THE kind"),
    ]
    scored_rows = collect_rows(
        score(
            make_documents_df(spark, rows, clashing=True),
            TrigramModel.load(str(tmp_path / "model")),
            waves=1,
        )
    )
    reference_model = ReferenceLanguageModel(text for _, text in training_rows)
    texts_by_id = dict(rows)
    assert (
        len(scored_rows) == len(rows)
        and model.vocabulary.n_tokens == reference_model.n_tokens
    )
    for row in scored_rows:
        trigrams = get_trigrams(texts_by_id[row["doc_id"]])
        assert (row["n_tokens"], row["n_known"]) == (
            len(trigrams),
            sum(w in reference_model.known for _, _, w in trigrams),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10(reference_model.unigram(w)) for _, _, w in trigrams)
        )
        exact_score = sum(
            math.log10(reference_model.chance(*trigram)) for trigram in trigrams
        )
        assert row["score"] == pytest.approx(
            exact_score, abs=0.501 * len(trigrams) / STEPS_PER_DECADE
        )
    held_out_rows = [row for row in scored_rows if row["doc_id"] in range(1000, 1050)]
    assert sum(row["score"] for row in held_out_rows) > 0.7 * sum(
        row["base_score"] for row in held_out_rows
    )


def test_hot_bigram_count_is_bounded_regardless_of_corpus_size(spark, monkeypatch):
    monkeypatch.setattr("arealis.llm.language_model.MAX_BIGRAM_TOKENS", 16)
    monkeypatch.setattr("arealis.llm.language_model.MAX_HOT_BIGRAMS", 10)
    rows = [(i, f"w{i % 100} of the") for i in range(3000)]
    assert (
        2
        <= len(train_trigram_model(make_documents_df(spark, rows), waves=1).hot_bigrams)
        <= 10
    )


def test_empty_tables(spark):
    model = train_trigram_model(make_documents_df(spark, []), waves=1)
    assert collect_rows(score(make_documents_df(spark, []), model, waves=1)) == []
    [row] = collect_rows(score(make_documents_df(spark, [(1, "a b")]), model, waves=1))
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (
        3,
        0,
        0,
        0,
    )
