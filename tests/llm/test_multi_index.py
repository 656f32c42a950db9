import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from arealis.llm import jobs
from arealis.llm.kernels.quantiser import iter_cells_by_distance
from arealis.llm.multi_index import MultiIndex
from tests.llm.corpus import collect_rows


def table(spark, rows):
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float32())),
    }
    conflicting_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in ("id", "vector", "cell", "score", "rank")
    }
    return spark.createDataFrame(pa.table(columns | conflicting_columns)).repartition(3)


def brute_force_knn(vectors, query_id, k):
    """Return the ids (row indices) of the ``k`` nearest neighbours by inner product, excluding the query itself."""
    scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
    return [
        i for i in np.argsort(-scores, kind="stable")[: k + 1].tolist() if i != query_id
    ][:k]


def collect_neighbours(result_df):
    neighbours_by_query = defaultdict(list)
    for row in sorted(collect_rows(result_df), key=lambda row: row["rank"]):
        neighbours_by_query[row["query_id"]].append((row["vec_id"], row["score"]))
        assert row["rank"] == len(neighbours_by_query[row["query_id"]])
    return neighbours_by_query


def compute_recall(neighbours_by_query, vectors, k):
    for query_id, neighbours in neighbours_by_query.items():
        assert (
            len(neighbours) == k
            and neighbours == sorted(neighbours, key=lambda x: (-x[1], x[0]))
            and query_id not in dict(neighbours)
        )
        exact_scores = [
            math.fsum(vectors[query_id].astype(float) * vectors[neighbour_id])
            for neighbour_id, _ in neighbours
        ]
        assert [score for _, score in neighbours] == pytest.approx(
            exact_scores, rel=1e-13, abs=1e-15
        )
    return np.mean(
        [
            len(dict(neighbours).keys() & brute_force_knn(vectors, query_id, k)) / k
            for query_id, neighbours in neighbours_by_query.items()
        ]
    )


def test_iter_cells_yields_each_cell_once_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    first_distances = rng.integers(0, 9, 7).astype(float)
    second_distances = rng.normal(size=11)
    distances, cells = zip(*iter_cells_by_distance(first_distances, second_distances))
    summed_distances = np.add.outer(first_distances, second_distances).ravel()
    assert (
        sorted(cells) == list(range(77))
        and list(distances)
        == sorted(summed_distances)
        == summed_distances[list(cells)].tolist()
    )


def test_exhaustive_search_matches_brute_force_with_skewed_data_and_small_batches(
    spark, monkeypatch
):
    monkeypatch.setattr("arealis.llm.multi_index.SHARD_NUMBERS", 400)
    monkeypatch.setattr("arealis.llm.multi_index.BATCH_NUMBERS", 200)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(900, 7)) * rng.uniform(0.1, 3, (900, 1))).astype(
        np.float32
    )
    vectors[rng.choice(900, 300, replace=False)] = 2 * vectors[0]
    vectors_df = table(spark, list(enumerate(vectors)))
    index = MultiIndex.build(vectors_df)
    neighbours_by_query = collect_neighbours(
        index.search(
            vectors_df.where("vec_id % 5 = 0"), 10, depth=index.quantiser.n_cells
        )
    )
    assert index.entries.count() == index.cell_sizes.sum() == 900
    assert {
        query_id: list(dict(neighbours))
        for query_id, neighbours in neighbours_by_query.items()
    } == {
        query_id: brute_force_knn(vectors, query_id, 10)
        for query_id in range(0, 900, 5)
    }


def test_calibrated_depth_on_clustered_vectors_is_small_and_generalises_to_held_out_queries(
    spark,
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 32))[rng.integers(0, 40, 8000)] + 0.3 * rng.normal(
        size=(8000, 32)
    )
    vectors = vectors.astype(np.float32)
    vectors_df = table(spark, list(enumerate(vectors)))
    index = MultiIndex.build(vectors_df, cell_entries=4)
    depth = index.depth_for(vectors_df.where("vec_id % 20 = 1"), 20)
    assert depth < index.quantiser.n_cells / 20
    assert (
        compute_recall(
            collect_neighbours(
                index.search(vectors_df.where("vec_id % 20 = 0"), 20, depth)
            ),
            vectors,
            20,
        )
        >= 0.9
    )


def test_job_meets_target_recall_on_unclustered_vectors(spark, data_root):
    embeddings_table = pq.read_table(
        data_root / "sf0.1" / "embeddings.parquet"
    ).sort_by("vec_id")
    vectors = np.stack(embeddings_table["embedding"].to_numpy())
    neighbours_by_query = collect_neighbours(
        jobs.embedding_neighbours(spark, str(data_root / "sf0.1"))
    )
    assert (
        sorted(neighbours_by_query) == list(range(0, len(vectors), 20))
        and compute_recall(neighbours_by_query, vectors, 20) >= 0.9
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    data = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [1.0, 1.0, 5.0]),
        (4, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    data = table(spark, [*data, *enumerate(invalid_vectors, 10)])
    assert collect_neighbours(MultiIndex.build(data).search(data, 20)) == {
        1: [(2, 3.0), (3, 3.0), (4, -1.0)],
        2: [(1, 3.0), (3, 3.0), (4, -3.0)],
        3: [(1, 3.0), (2, 3.0), (4, -1.0)],
        4: [(1, -1.0), (3, -1.0), (2, -3.0)],
    }


def test_empty_tables(spark):
    vectors_df = table(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = table(spark, [])
    assert (
        collect_rows(MultiIndex.build(empty_df).search(vectors_df, 3))
        == collect_rows(MultiIndex.build(vectors_df).search(empty_df, 3))
        == []
    )


def test_saved_index_can_be_extended_with_higher_dimensional_vectors(spark, tmp_path):
    vectors = np.random.default_rng(3).normal(size=(600, 9)).astype(np.float32)
    vectors[:400, 7:] = 0
    initial_df = table(spark, list(enumerate(vectors[:400, :7])))
    appended_df = table(spark, list(enumerate(vectors))[390:])
    original_index = MultiIndex.build(initial_df)
    original_index.save(str(tmp_path))
    with pytest.raises(FileExistsError):
        original_index.save(str(tmp_path))

    loaded_index = MultiIndex.load(spark, str(tmp_path))
    queries_df = table(spark, list(enumerate(vectors))[::20])
    assert collect_neighbours(
        loaded_index.search(queries_df, 5, depth=4)
    ) == collect_neighbours(original_index.search(queries_df, 5, depth=4))
    index = loaded_index.extended(appended_df).extended(table(spark, [(1, None)]))
    neighbours_by_query = collect_neighbours(
        index.search(queries_df, 10, depth=index.quantiser.n_cells)
    )
    assert index.cell_sizes.sum() == 600
    assert {
        query_id: list(dict(neighbours))
        for query_id, neighbours in neighbours_by_query.items()
    } == {
        query_id: brute_force_knn(vectors, query_id, 10)
        for query_id in range(0, 600, 20)
    }
    assert (
        compute_recall(collect_neighbours(index.search(queries_df, 10)), vectors, 10)
        >= 0.9
    )


def test_each_shard_is_searched_in_a_separate_task(spark, monkeypatch):
    def report_partition_id(queries, entries, quantiser, k):
        partition_id = TaskContext.get().partitionId()
        return pa.table(
            {
                "query_id": [min(entries["cell"].to_pylist())],
                "variant": [0],
                "vec_id": [partition_id],
                "score": [0.0],
            }
        )

    monkeypatch.setattr("arealis.llm.multi_index._search_shard", report_partition_id)
    vectors_df = table(
        spark,
        list(
            enumerate(
                np.random.default_rng(4).normal(size=(2000, 8)).astype(np.float32)
            )
        ),
    )
    index = MultiIndex.build(vectors_df)
    result_df = index.search(vectors_df.where("vec_id < 5"), 1, index.quantiser.n_cells)
    # Expect one shuffle each for the queries, the index entries and the resulting neighbours.
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 3
    )
    partition_ids = [row["vec_id"] for row in collect_rows(result_df)]
    assert (
        len(partition_ids)
        == len(set(partition_ids))
        == len(set(index._shards()[index.cell_sizes > 0]))
    )
