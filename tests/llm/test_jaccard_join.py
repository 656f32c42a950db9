from collections import Counter
from itertools import combinations
from math import comb

import pytest

from arealis.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from arealis.operators.joins import split_hot_keys
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    lower,
    collect_rows,
    words,
)


def get_shingles(text, width):
    tokens = words(lower(text))
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def reference_jaccard_join(rows, width, threshold_percent):
    """Compute the connected component rows and the links between distinct shingle sets by brute force."""
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    representatives = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    pairs = [
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(representatives.values()), 2)
    ]
    links = [
        (a, b, n)
        for a, b, n in pairs
        if 100 * n
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    while unmerged_pairs := [
        (a, b) for a, b, _ in links if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_pairs:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    class_ids = {
        doc_id: representatives.get(shingles, doc_id)
        for doc_id, shingles in shingle_sets.items()
    }
    return (
        sorted(
            (i, len(shingle_sets[i]), class_ids[i], component_ids[class_ids[i]])
            for i, _ in rows
        ),
        links,
    )


def prose_corpus():
    generator = TextGenerator(4)
    base = generator.prose(25)
    footer = generator.prose(4)
    long_text = generator.prose(2500)
    texts = [generator.edited(base, generator.randint(1, 9)) for _ in range(80)]
    texts += [footer] * 40 + [long_text, generator.edited(long_text, 90)]
    texts += [
        f"{generator.prose(generator.randint(0, 8))} {footer}" for _ in range(60)
    ] + [generator.prose(20)]
    for _ in range(25):
        texts.append(generator.edited(texts[-1], 3))
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "A b\tc d e\nf  G",
        "p q r s t u",
        "p q r s t u v",
    ]
    generator.shuffle(texts)
    return [*enumerate(texts), (0, texts[0]), *EDGE_CASE_ROWS]


def dense_corpus():
    generator = TextGenerator(5)
    return [
        (i, " ".join(generator.sample("abcdefghijklmnopqrst", generator.randint(2, 9))))
        for i in range(250)
    ]


@pytest.mark.parametrize(
    ("corpus", "width", "percent"), [(prose_corpus, 5, 75), (dense_corpus, 1, 60)]
)
def test_matches_brute_force(spark, monkeypatch, corpus, width, percent):
    monkeypatch.setattr("arealis.operators.joins.MAX_BLOCK_ROWS", 25)
    components, links = reference_jaccard_join(corpus(), width, percent)
    join = JaccardJoin.of(
        make_documents_df(spark, corpus(), clashing=True), width, percent
    )
    assert (
        sorted(tuple(row.values()) for row in collect_rows(join.components()))
        == components
    )
    assert (
        sorted(tuple(row.values())[:3] for row in collect_rows(join.links())) == links
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs passed to each verification step."""
    counts, verify = [], JaccardJoin._verify
    monkeypatch.setattr(
        JaccardJoin,
        "_verify",
        lambda join, pairs_df: counts.append(pairs_df.count())
        or verify(join, pairs_df),
    )
    return counts


def test_documents_just_below_threshold_avoid_all_pairs_comparison(spark, compared):
    generator = TextGenerator(15)
    base = " ".join(generator.words(200))
    rows = [(i, generator.edited(base, 5)) for i in range(400)]
    components_df = JaccardJoin.of(make_documents_df(spark, rows)).components()
    assert (
        sorted(tuple(row.values()) for row in collect_rows(components_df))
        == reference_jaccard_join(rows, 5, 75)[0]
    )
    assert sum(compared) < 400 * 399 / 2 / 10


def test_near_duplicate_cluster_needs_few_comparisons_per_document(spark, compared):
    generator = TextGenerator(6)
    base = generator.prose(30)
    rows = [(i, generator.edited(base, 2)) for i in range(1, 600)] + [(None, base)]
    other_rows = [
        (700, "same row"),
        (700, "same row"),
        (700, "other text"),
        (None, "no id"),
        (701, None),
        (702, None),
    ]
    docs_df = make_documents_df(spark, rows + other_rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and sum(compared) < 5 * len(rows)
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_rows(deduplicated_df)
    ) == Counter([rows[0], *other_rows[1:]])


def test_ties_on_id_and_text_are_broken_by_other_columns(spark):
    docs_df = make_documents_df(
        spark, [(1, "same text")] * 3, source=["web", "books", "news"]
    )
    assert [row["source"] for row in collect_rows(drop_near_duplicates(docs_df))] == [
        "books"
    ]


def test_empty_table(spark):
    assert collect_rows(JaccardJoin.of(make_documents_df(spark, [])).components()) == []


def record_candidate_pair_counts(monkeypatch):
    """Return a list that records the number of row pairs each candidate join produces before filtering."""
    counts = []

    def spy_split_hot_keys(*args, **kwargs):
        left_df, right_df, join_keys = split_hot_keys(*args, **kwargs)
        counts.append(left_df.join(right_df, join_keys).count())
        return left_df, right_df, join_keys

    monkeypatch.setattr("arealis.llm.jaccard_join.split_hot_keys", spy_split_hot_keys)
    return counts


@pytest.fixture(scope="module", params=[400, 1600])
def template_family(spark, request):
    """Return pages mostly just below the threshold, their components, and the ratio of candidate pairs to all pairs."""
    generator = TextGenerator(15)
    base = " ".join(generator.words(200))
    rows = [(i, generator.edited(base, 5)) for i in range(request.param)]
    with pytest.MonkeyPatch.context() as monkeypatch:
        candidate_counts = record_candidate_pair_counts(monkeypatch)
        components = collect_rows(
            JaccardJoin.of(make_documents_df(spark, rows)).components()
        )
    return rows, components, sum(candidate_counts) / comb(len(rows), 2)


def test_most_template_family_pairs_are_not_candidates(template_family):
    rows, components, candidate_ratio = template_family
    assert (
        sorted(tuple(row.values()) for row in components)
        == reference_jaccard_join(rows, 5, 75)[0]
    )
    assert candidate_ratio < 1 / 3


@pytest.mark.xfail(
    strict=True,
    reason="pages with few edits still meet many others: the shares are 0.29 and 0.27",
)
def test_template_family_candidate_ratio_is_below_one_quarter(template_family):
    *_, candidate_ratio = template_family
    assert candidate_ratio < 1 / 4


@pytest.mark.parametrize(
    ("corpus", "width", "percent"), [(prose_corpus, 5, 75), (dense_corpus, 1, 60)]
)
def test_segment_matching_alone_finds_all_links(
    spark, monkeypatch, corpus, width, percent
):
    monkeypatch.setattr("arealis.llm.jaccard_join.CROWD", 0)
    components, links = reference_jaccard_join(corpus(), width, percent)
    join = JaccardJoin.of(make_documents_df(spark, corpus()), width, percent)
    assert (
        sorted(tuple(row.values()) for row in collect_rows(join.components()))
        == components
    )
    assert (
        sorted(tuple(row.values())[:3] for row in collect_rows(join.links())) == links
    )


def test_near_duplicates_avoid_all_pairs_join_when_hub_is_outside_cluster(
    spark, monkeypatch
):
    generator = TextGenerator(21)
    candidate_counts = record_candidate_pair_counts(monkeypatch)
    article, footer = (" ".join(generator.words(200)) for _ in range(2))
    # The last page matches no other page, but each article shingle ranks earlier in its set than in the near-duplicates' sets.
    rows = [(i, generator.edited(article, 1)) for i in range(300)] + [
        (1000 + i, footer) for i in range(400)
    ]
    rows += [(2000, f"{article} {footer}")]
    components = collect_rows(
        JaccardJoin.of(make_documents_df(spark, rows)).components()
    )
    assert {row["doc_id"]: row["component_id"] for row in components} == {
        i: i // 1000 * 1000 for i, _ in rows
    }
    assert sum(candidate_counts) < 100 * len(rows)
