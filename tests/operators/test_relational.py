"""Test ranking, group shares, apportionment, connected components, set similarity and raking on small edge cases."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import asc_nulls_last, col, desc
from pytest import approx

from arealis.operators import components
from arealis.operators import similar_sets as set_search
from arealis.operators.joins import first_per_group, with_group_share
from arealis.operators.measures import Measures, apportion
from arealis.operators.raking import rake
from arealis.operators.ranking import number_rows, quantile_classes
from arealis.operators.similar_sets import similar_sets


@pytest.fixture
def cluster(spark):
    """Return a session that plans small tables like large ones, without broadcast joins or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


def test_row_numbers_are_consecutive_across_partitions_and_skewed_groups(cluster):
    df = cluster.range(3000).selectExpr(
        "id", "if(id % 3 = 0, null, id % 40) as key", "hash(id) as weight"
    )
    expected = df.toPandas().sort_values("id")
    ungrouped = number_rows(df, [desc("weight")], "n").toPandas().sort_values("id")
    grouped = number_rows(df, ["weight"], "n", ["key"]).toPandas().sort_values("id")
    assert ungrouped.n.tolist() == expected.weight.rank(ascending=False).tolist()
    assert (
        grouped.n.tolist()
        == expected.groupby("key", dropna=False).weight.rank().tolist()
    )


def test_quantile_classes_are_left_closed_and_keep_ties_together(cluster):
    groups = {
        "spread": [1, 2, 4, 10],
        "tied": [0, 5, 5, 5, 5, 9],
        "lone": [7, None],
        None: [1, 2, 3, 4, 5],
    }
    expected = {
        "spread": [1, 2, 3, 4],
        "tied": [1, 4, 4, 4, 4, 4],
        "lone": [4, None],
        None: [1, 2, 3, 4, 4],
    }
    groups["void"] = expected["void"] = [None]
    df = cluster.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, value int",
    )
    actual = defaultdict(list)
    for row in (
        quantile_classes(df, "value", ["key"], "quartile")
        .orderBy(asc_nulls_last("value"))
        .collect()
    ):
        actual[row.key].append(row.quartile)
    assert actual == expected


def test_group_share_uses_skew_join_for_hot_key(cluster):
    df = cluster.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, null) as key", "abs(hash(id)) as n"
    )
    shares_df = with_group_share(df, "n", ["key"], "share")
    assert sum(row.share for row in shares_df.collect()) == approx(6001)
    assert "skew=true" in shares_df._jdf.queryExecution().executedPlan().toString()


def test_returns_first_row_per_group(spark):
    df = spark.createDataFrame(
        [(3, None, 5), (2, None, 5), (1, None, 4), (4, "a", 0)],
        "id int, key string, n int",
    )
    assert sorted(first_per_group(df, ["key"], [-col("n"), "id"]).collect()) == [
        (2, None, 5),
        (4, "a", 0),
    ]


def test_apportion_drops_unmatched_sources_and_propagates_nulls(spark):
    wide_df = spark.createDataFrame(
        [("A", 100, 1), ("B", 50, None), ("C", 30, 3)],
        "id string, people int, weight int",
    )
    crosswalk = [("A", 1, 0.25), ("A", 2, 0.75), ("B", 2, 1.0), ("D", 3, 1.0)]
    crosswalk = spark.createDataFrame(crosswalk, "id string, zone int, w double")
    totals_df = apportion(Measures.from_wide(wide_df, ["id"]), crosswalk, ["zone"], "w")
    actual = {
        (row.zone, row.name): (row.value, row.n_sources, row.n_missing)
        for row in totals_df.collect()
    }
    assert actual == {
        (1, "people"): (25, 1, 0),
        (1, "weight"): (0.25, 1, 0),
        (2, "people"): (125, 2, 0),
        (2, "weight"): (None, 2, 1),
    }


def test_connected_components_of_long_chain_star_and_self_loop(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_BLOCK_LINKS", 250)
    nodes = np.random.default_rng(10).permutation(700).astype(str)
    chain, star, pair, self_loop = np.split(nodes, [500, 697, 699])
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star[1:]),
        pair,
        pair,
        (self_loop[0], self_loop[0]),
    ]
    labels_df = components.connected_components(
        spark.createDataFrame(np.array(edges).tolist(), ["node", "other"])
    )
    actual = labels_df.toPandas().groupby("component").node.apply(sorted)
    assert sorted(actual) == sorted(
        sorted(group) for group in (chain, star, pair, self_loop)
    )


@pytest.mark.parametrize("threshold, block", [(0.5, 8), (0.8, 4000)])
def test_similar_sets_matches_brute_force(spark, monkeypatch, threshold, block):
    monkeypatch.setattr("arealis.operators.joins.MAX_BLOCK_ROWS", block)
    rng = np.random.default_rng(11)
    sets = [set(rng.choice(12, rng.integers(1, 9)).tolist()) for _ in range(80)]
    sets += [{0}] * 30 + [{0, *rng.choice(2500, 3000).tolist()} for _ in range(6)]
    members = pd.DataFrame(
        [(key, item) for key, items in enumerate(sets) for item in items],
        columns=["id", "item"],
    )
    pairs = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    ]
    actual = similar_sets(
        spark.createDataFrame(members), "id", "item", threshold
    ).collect()
    assert sorted(actual) == [pair for pair in pairs if pair[3] >= threshold]


def test_similar_sets_generates_few_candidate_pairs(spark, monkeypatch):
    candidate_dfs = []
    original_fn = set_search._meetings
    monkeypatch.setattr(
        set_search,
        "_meetings",
        lambda *args: candidate_dfs.append(original_fn(*args)) or candidate_dfs[0],
    )
    rng = np.random.default_rng(17)
    popularity = 1 / np.arange(5, 1505)
    sizes = 20 + rng.lognormal(4, 1, 500).astype(int)
    sets = [
        set(rng.choice(1500, size, p=popularity / popularity.sum()).tolist())
        for size in sizes
    ]
    sets += [{item for item in items if rng.random() < 0.55} for items in sets[:60]]
    members = pd.DataFrame(
        [(key, item) for key, items in enumerate(sets) for item in items],
        columns=["id", "item"],
    )
    actual = (
        similar_sets(spark.createDataFrame(members), "id", "item", 0.5)
        .select("id", "other")
        .collect()
    )
    pairs = {
        (i, j): 2 * len(a & b) >= len(a | b)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    }
    assert sorted(actual) == [pair for pair, is_similar in pairs.items() if is_similar]
    assert candidate_dfs[0].count() < len(pairs) / 5


def test_raking_converges_on_nearly_diagonal_table(spark):
    rows = [
        ("a", 1000.0, [1e4, 1.0, 1.0]),
        ("b", 3000.0, [1.0, 1e4, 1.0]),
        ("c", 6000.0, [1.0, 1.0, 1e4]),
    ]
    initial = Measures(
        spark.createDataFrame(rows, "id string, total double, values array<double>"),
        ("x", "y", "z"),
    )
    column_targets = np.array([1010.0, 2995.0, 5995.0])
    fitted = np.array(
        [
            row["values"]
            for row in rake(initial, "total", column_targets)
            .rows.orderBy("id")
            .collect()
        ]
    )
    assert fitted.sum(axis=1) == approx([1000, 3000, 6000], rel=1e-10)
    assert fitted.sum(axis=0) == approx(column_targets, rel=1e-10)
    assert np.linalg.matrix_rank(fitted / [row[2] for row in rows]) == 1
