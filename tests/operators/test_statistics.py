"""Compare correlations, hot spot scores and top-k matching with reference calculations."""

import numpy as np
import pyarrow as pa
import pytest

from arealis.operators import best_matches, joins
from arealis.operators.measures import Measures
from arealis.operators.spatial.hot_spots import score_hot_spots
from tests.support.datasets import assert_rows


def make_measures(spark, matrix):
    values = pa.array(matrix.tolist(), pa.list_(pa.float64()), from_pandas=True)
    df = spark.createDataFrame(
        pa.table({"id": np.arange(len(matrix)), "values": values})
    ).repartition(5)
    return Measures(df, tuple(f"v{i}" for i in range(matrix.shape[1])))


def make_tagged_df(spark, matrix, tags):
    columns = {
        "key": np.arange(len(matrix)),
        "vector": pa.array(matrix.tolist(), pa.list_(pa.float64())),
    }
    return spark.createDataFrame(
        pa.table(columns | {"tags": pa.array(tags, pa.list_(pa.int64()))})
    )


def brute_force_top_k(queries, query_tags, candidates, candidate_tags, k):
    expected = []
    for key, (query, tags) in enumerate(zip(queries, query_tags)):
        scores = candidates @ query
        ranked = np.argsort(-scores.round(9), kind="stable").tolist()
        eligible = [
            match
            for match in ranked
            if not set(tags or ()) & set(candidate_tags[match] or ())
        ]
        expected += [
            (key, rank, match, scores[match])
            for rank, match in enumerate(eligible[:k], 1)
        ]
    return expected


def test_hot_spot_scores_match_getis_ord_formula(spark):
    rng = np.random.default_rng(21)
    matrix = rng.normal(size=(60, 3)) + np.linspace(-2, 2, 60)[:, None]
    matrix[:, 2], matrix[rng.random(60) < 0.3, 1] = 4, np.nan
    pairs = [(i, i + step)[:: (-1) ** i] for i in range(50) for step in (1, 3)] + [
        (0, 99)
    ]
    weights = np.eye(60)
    for pair in pairs[:-1]:
        weights[pair] = weights[pair[::-1]] = 1

    expected = []
    for col_index in (0, 1):
        valid_ids = np.flatnonzero(~np.isnan(matrix[:, col_index]))
        x = matrix[valid_ids, col_index]
        w = weights[np.ix_(valid_ids, valid_ids)]
        n = len(valid_ids)
        z_scores = (
            (w @ x - x.mean() * w.sum(1))
            / x.std()
            / np.sqrt((n * w.sum(1) - w.sum(1) ** 2) / (n - 1))
        )
        labels = [
            {1: "hot", -1: "cold"}.get(np.sign(z) * (abs(z) >= 1.96)) for z in z_scores
        ]
        expected += zip(
            valid_ids.tolist(),
            [f"v{col_index}"] * n,
            w.sum(1).astype(int).tolist(),
            z_scores,
            labels,
        )
    assert {row[4] for row in expected} == {"hot", "cold", None} and min(
        row[2] for row in expected
    ) == 1
    assert_rows(
        score_hot_spots(
            make_measures(spark, matrix), spark.createDataFrame(pairs, "a long, b long")
        ),
        expected,
    )


def test_top_k_matches_brute_force_with_ties_and_exclusions(spark, monkeypatch):
    monkeypatch.setattr(best_matches, "BOX_CANDIDATES", 40)
    monkeypatch.setattr(best_matches, "BATCH_QUERIES", 16)
    monkeypatch.setattr(joins, "MAX_BLOCK_ROWS", 30)
    rng = np.random.default_rng(22)
    queries, candidates = (rng.integers(-2, 3, (n, 4)) / 10 for n in (90, 170))
    candidate_tags = [
        rng.choice(5, rng.integers(1, 3)).tolist() for _ in range(168)
    ] + [[], None]
    query_tags = [rng.choice(5, rng.integers(3)).tolist() for _ in range(88)] + [
        None,
        list(range(5)),
    ]
    matches_df = best_matches.top_k_matches(
        make_tagged_df(spark, queries, query_tags),
        make_tagged_df(spark, candidates, candidate_tags),
        3,
    )
    expected = brute_force_top_k(queries, query_tags, candidates, candidate_tags, 3)
    assert_rows(
        matches_df.select("key", "position", "match", "score"), expected, abs=1e-12
    )


def test_top_k_prunes_boxes_below_score_threshold(spark, monkeypatch):
    visit_counts = []
    original_search = best_matches._search
    monkeypatch.setattr(best_matches, "BOX_CANDIDATES", 25)
    monkeypatch.setattr(
        best_matches,
        "_search",
        lambda df, *args: visit_counts.append(df.count()) or original_search(df, *args),
    )
    rng = np.random.default_rng(23)
    queries = rng.random((50, 6))
    candidates = rng.dirichlet([0.3] * 6, 2000)
    queries -= np.sort(queries)[:, [-2]]
    matches_df = best_matches.top_k_matches(
        make_tagged_df(spark, queries, [[]] * 50),
        make_tagged_df(spark, candidates, [[]] * 2000),
        5,
    )
    expected = brute_force_top_k(queries, [[]] * 50, candidates, [[]] * 2000, 5)
    assert_rows(matches_df.select("key", "position", "match", "score"), expected)
    assert sum(visit_counts) < 0.2 * 50 * 2000 / 25


@pytest.mark.parametrize("sizes", [(0, 2), (2, 0)])
def test_top_k_is_empty_without_queries_or_candidates(spark, sizes):
    assert best_matches.top_k_matches(
        *(make_tagged_df(spark, np.ones((n, 3)), [[]] * n) for n in sizes), 3
    ).isEmpty()
