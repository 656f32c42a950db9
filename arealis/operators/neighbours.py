"""Approximate nearest neighbours of every vector, using a self-tuning two-level inverted file (IVF) index.

Vectors are assigned to their nearest coarse centre, and each resulting *cell* is clustered into short inverted *lists*.
A query is compared with the coarse centres, then with the list centres in its nearest cells, then with the members of
its nearest lists. The number of cells and lists to probe is tuned on a sample: one pass finds the exact neighbours of
the trial vectors, and the probe counts are set to reach the target recall on them. Only the coarse centres, whose
number grows with the square root of the row count, have to fit on one machine.

Nearby cells are co-located in *shards*. A query is shuffled to a shard once, however many lists it probes there, and
only its top matches across the whole shard are returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from arealis.kernels.arrays import (
    build_list_array,
    run_start_mask,
    expand_run_lengths,
    flatten_list_array,
)
from arealis.operators.kmeans import run_lloyd, nearest_centres, seeded_centres
from arealis.operators.vectors import Vectors, as_matrix
from arealis.runtime import materialise, materialise_with_count

LIST_SIZE = 32
MAX_SHARD_VECTORS = 100_000
# A visit is a (query, shard) pair. A shard is replicated per block of visits; these bound a block's input and output rows.
MIN_BLOCK_VISITS = 1_000
MAX_BLOCK_VISITS = 100_000
MAX_BLOCK_FOUND = 2_000_000

_SEED = 42
_ITERATIONS = 5
_ROWS_PER_BATCH = 256
_MAX_BATCH_ELEMENTS = 1 << 20
_LIST_BITS = 24


def nearest_neighbours(
    vectors: Vectors, k: int, recall: float = 0.97, n_trials: int = 1_000
) -> DataFrame:
    """Return ``k`` other keys per key as ``neighbour``, with the exact ``distance`` and a 1-based ``position``.

    The search is tuned to reach ``recall`` on ``n_trials`` vectors sampled by hash. Regardless of table size, the
    standard error of the measured recall is below ``sqrt(recall * (1 - recall) / n_trials)``.
    """
    rows = vectors.rows.selectExpr(f"{vectors.key} as key", "vector")
    width = vectors.width
    centres = seeded_centres(
        vectors,
        math.isqrt(vectors.count // LIST_SIZE) + 1,
        _SEED,
        _ITERATIONS,
        "random",
    )
    centres = centres if vectors.count else np.zeros((1, width))

    # Among duplicate vectors, only those with the lowest keys can ever be returned.
    members = _top_k_per_group(rows, "vector", ["key"], k + 1).drop("position")
    members = materialise(members.withColumn("cell", _nearest_cells(centres, 1)[0]))
    cell_sizes = np.zeros(len(centres), np.int64)
    for cell_id, size in members.groupBy("cell").count().collect():
        cell_sizes[cell_id] = size
    members, lists = _build_inverted_lists(members, cell_sizes, width)
    cell_shard = lit(_assign_cells_to_shards(centres, cell_sizes / LIST_SIZE).tolist())[
        col("cell")
    ]

    def find_nearest_lists(queries: DataFrame, n_cells: int, n_lists: int) -> DataFrame:
        cell_probes = queries.select(
            "key", explode(_nearest_cells(centres, n_cells)).alias("cell")
        )
        matches = _search(
            cell_probes,
            lists.withColumnRenamed("list", "key"),
            "cell",
            cell_shard,
            queries,
            n_lists,
            width,
        )
        return _top_k_per_group(
            matches, "key", ["distance", "neighbour"], n_lists
        ).selectExpr("key", "neighbour as list", "position")

    trials = materialise(
        members.orderBy(xxhash64("key")).limit(n_trials).select("key", "vector")
    )
    ground_truth = materialise(_exact_neighbours(trials.toArrow(), members, centres, k))
    n_cells = max(
        _rank_quantile(ground_truth, "cell_rank", (1 + recall) / 2),
        _min_probe_count(cell_sizes, k),
    )
    # Neighbours in unprobed cells are missed, so list-level recall must be higher to compensate.
    reachable = ground_truth.join(
        find_nearest_lists(trials, n_cells, vectors.count), ["key", "list"]
    )
    smallest_sizes = [
        size for (size,) in lists.select("size").orderBy("size").take(k + 1)
    ]
    n_lists = max(
        _rank_quantile(reachable, "position", 2 * recall / (1 + recall)),
        _min_probe_count(smallest_sizes, k),
    )

    probes = find_nearest_lists(rows, n_cells, n_lists)
    list_shard = _shard_of_list(centres, cell_sizes)
    matches = _search(probes, members, "list", list_shard, rows, k + 1, width).where(
        "key != neighbour"
    )
    return _top_k_per_group(
        matches, "key", ["distance", "neighbour"], k
    ).withColumnRenamed("key", vectors.key)


def _build_inverted_lists(
    members: DataFrame, cell_sizes: np.ndarray, width: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each member to a ``list``. Also return each list's ``cell``, ``size`` and centre ``vector``."""
    n_shards = lit(np.ceil(cell_sizes / MAX_SHARD_VECTORS).astype(int).tolist())[
        col("cell")
    ]
    shard = pmod(xxhash64("key"), n_shards) * len(cell_sizes) + col("cell")

    def cluster_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        matrix = as_matrix(table["vector"], width)
        initial_centres = np.random.default_rng(_SEED).permutation(matrix)[
            : max(len(matrix) // LIST_SIZE, 1)
        ]
        labels, _ = nearest_centres(
            matrix, centres := run_lloyd(matrix, initial_centres, _ITERATIONS)
        )
        table = table.append_column(
            "list", pa.array(table["shard"].to_numpy() << _LIST_BITS | labels)
        )
        return table.append_column(
            "centre",
            build_list_array(
                pa.array(centres[labels].ravel()), np.full(len(matrix), width)
            ),
        )

    sharded = members.withColumn("shard", shard)
    schema = sharded.selectExpr(
        "*", "bigint(null) as list", "cast(null as array<double>) as centre"
    ).schema
    indexed = materialise(sharded.groupBy("shard").applyInArrow(cluster_shard, schema))
    lists = indexed.groupBy("cell", "list").agg(
        count("*").alias("size"), first("centre").alias("vector")
    )
    return indexed.select("key", "vector", "cell", "list"), materialise(lists)


def _assign_cells_to_shards(centres: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bisect cells along their principal axis until each shard fits. A shard's ID is that of one of its cells."""
    shards = np.zeros(len(centres), np.int64)
    pending = [np.arange(len(centres))]
    while pending:
        cells = pending.pop()
        if len(cells) == 1 or sizes[cells].sum() <= MAX_SHARD_VECTORS:
            shards[cells] = cells[0]
            continue
        centred = centres[cells] - centres[cells].mean(axis=0)
        axis = np.linalg.svd(centred, full_matrices=False).Vh[0]
        pending += np.array_split(cells[np.argsort(centred @ axis)], 2)
    return shards


def _shard_of_list(centres: np.ndarray, cell_sizes: np.ndarray) -> Column:
    """Map each list to its cell's shard. A cell that was split for clustering has one shard per split."""
    split_id = shiftright("list", _LIST_BITS)
    cell = split_id % len(centres)
    return (
        split_id
        - cell
        + lit(_assign_cells_to_shards(centres, cell_sizes).tolist())[cell]
    )


def _search(
    probes: DataFrame,
    targets: DataFrame,
    group: str,
    shard: Column,
    queries: DataFrame,
    k: int,
    width: int,
) -> DataFrame:
    """Return each query's ``k`` nearest targets per shard as ``key``, ``neighbour`` and ``distance``.

    ``probes`` lists the values of ``group`` to search for each ``key``, and ``shard`` maps a group to its shard.
    """

    def search_block(query_table: pa.Table, target_table: pa.Table) -> pa.Table:
        target_table = target_table.sort_by("key")
        groups = query_table["groups"].combine_chunks()
        matrices = as_matrix(query_table["vector"], width), as_matrix(
            target_table["vector"], width
        )
        query_idx, target_idx, distances = _knn_in_groups(
            *matrices, groups, target_table[group].to_numpy(), k
        )
        return pa.table(
            {
                "key": query_table["key"].take(query_idx),
                "neighbour": target_table["key"].take(target_idx),
                "distance": distances,
            }
        )

    visits = (
        probes.withColumn("shard", shard)
        .groupBy("key", "shard")
        .agg(collect_list(group).alias("groups"))
    )
    visits, n_visits = materialise_with_count(visits)
    visits_per_core = (
        n_visits // visits.sparkSession.sparkContext.defaultParallelism + 1
    )
    block_size = max(
        MIN_BLOCK_VISITS,
        min(visits_per_core, MAX_BLOCK_VISITS, MAX_BLOCK_FOUND // max(k, 1)),
    )
    block_counts = broadcast(
        visits.groupBy("shard").agg(ceil(count("*") / block_size).alias("n_blocks"))
    )
    query_df = visits.join(queries, "key").join(block_counts, "shard")
    query_df = query_df.selectExpr(
        "shard", "pmod(xxhash64(key), n_blocks) as block", "key", "vector", "groups"
    )
    target_df = targets.withColumn("shard", shard).join(block_counts, "shard")
    target_df = target_df.selectExpr(
        "shard", "explode(sequence(0, n_blocks - 1)) as block", "key", "vector", group
    )
    n_partitions = 2 * (n_visits // block_size) + 1
    query_df, target_df = (
        df.repartition(n_partitions, "shard", "block").groupBy("shard", "block")
        for df in (query_df, target_df)
    )
    schema = f"key {dict(queries.dtypes)['key']}, neighbour {dict(targets.dtypes)['key']}, distance double"
    return query_df.cogroup(target_df).applyInArrow(search_block, schema)


def _exact_neighbours(
    trials: pa.Table, members: DataFrame, centres: np.ndarray, k: int
) -> DataFrame:
    """Return the ``list`` and ``cell_rank`` (by distance from the trial) of each trial ``key``'s exact neighbours."""
    matrix = as_matrix(trials["vector"], centres.shape[1])
    cell_ranks = _squared_distances(matrix, centres).argsort(axis=1).argsort(axis=1) + 1

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trial_idx, member_idx, distances = _brute_force_knn(
                matrix, as_matrix(batch["vector"], centres.shape[1]), k + 1
            )
            columns = {
                "key": trials["key"].combine_chunks().take(trial_idx),
                "list": batch["list"].take(member_idx),
            }
            ranks = cell_ranks[trial_idx, batch["cell"].to_numpy()[member_idx]]
            yield pa.record_batch(columns | {"cell_rank": ranks, "distance": distances})

    schema = f"key {dict(members.dtypes)['key']}, list bigint, cell_rank bigint, distance double"
    nearest = _top_k_per_group(
        members.mapInArrow(search_batches, schema), "key", ["distance", "list"], k + 1
    )
    return nearest.where("position > 1").drop("position")


def _rank_quantile(rows: DataFrame, rank_col: str, quantile: float) -> int:
    """Return the discrete ``quantile`` of ``rank_col``, or 1 if there are no rows."""
    return int(
        rows.selectExpr(
            f"percentile_disc({quantile!r}D) within group (order by {rank_col})"
        ).first()[0]
        or 1
    )


def _min_probe_count(sizes: np.ndarray | list[int], k: int) -> int:
    """Return how many cells or lists must be probed to guarantee ``k`` vectors besides the query."""
    return int(np.searchsorted(np.cumsum(np.sort(sizes)), k + 1)) + 1


def _nearest_cells(centres: np.ndarray, depth: int) -> Column:
    @arrow_udf("array<int>")
    def nearest_cells(column: pa.Array) -> pa.Array:
        _, cells, _ = _brute_force_knn(
            as_matrix(column, centres.shape[1]), centres, depth
        )
        return build_list_array(
            pa.array(cells, pa.int32()), np.full(len(column), min(depth, len(centres)))
        )

    return nearest_cells("vector")


def _brute_force_knn(
    queries: np.ndarray, members: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, member indices and distances for up to ``k`` nearest members of each query."""
    k = min(k, len(members))
    indices = np.empty((len(queries), k), np.int64)
    distances = np.empty((len(queries), k))
    for start in range(0, len(queries) if k else 0, _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        indices[batch] = np.argpartition(
            _squared_distances(queries[batch], members), k - 1, axis=1
        )[:, :k]
        distances[batch] = np.linalg.norm(
            members[indices[batch]] - queries[batch, None], axis=2
        )
    return np.repeat(np.arange(len(queries)), k), indices.ravel(), distances.ravel()


def _knn_in_groups(
    queries: np.ndarray,
    members: np.ndarray,
    probes: pa.Array,
    member_groups: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`_brute_force_knn`, but search only each query's groups in ``probes``. Ties go to the lowest index."""
    # Re-rank 2k candidates by exact distance, so that rounding error does not break ties between duplicate vectors.
    candidates = _select_candidates(queries, members, probes, member_groups, 2 * k)
    results = []
    for batch in np.array_split(
        np.arange(len(queries)),
        candidates.size * queries.shape[1] // _MAX_BATCH_ELEMENTS + 1,
    ):
        indices = np.sort(candidates[batch], axis=1)
        distances = np.where(
            indices < 0,
            np.inf,
            np.linalg.norm(members[indices] - queries[batch, None], axis=2),
        )
        top_k = np.argsort(distances, axis=1, kind="stable")[:, :k]
        indices, distances = (
            np.take_along_axis(array, top_k, axis=1) for array in (indices, distances)
        )
        results.append(
            (
                batch[np.nonzero(indices >= 0)[0]],
                indices[indices >= 0],
                distances[indices >= 0],
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def _select_candidates(
    queries: np.ndarray,
    members: np.ndarray,
    probes: pa.Array,
    member_groups: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the indices of up to ``k`` nearest members in each query's probed groups, unordered and padded with -1."""
    groups, sizes = flatten_list_array(probes)
    probe_order = np.argsort(groups.to_numpy())
    member_order = np.argsort(member_groups)
    groups, query_idx = (
        groups.to_numpy()[probe_order],
        expand_run_lengths(sizes)[0][probe_order],
    )
    member_starts, member_stops = (
        np.searchsorted(member_groups[member_order], groups, side)
        for side in ("left", "right")
    )
    k = min(k, int(np.bincount(query_idx, member_stops - member_starts).max(initial=0)))
    best_indices = np.full((len(queries), k), -1)
    best_distances = np.full((len(queries), k), np.inf)
    run_starts = np.flatnonzero(run_start_mask(groups))
    for start, group_queries in zip(run_starts, np.split(query_idx, run_starts[1:])):
        if not len(
            member_idx := member_order[member_starts[start] : member_stops[start]]
        ):
            continue
        for batch in np.array_split(
            group_queries,
            len(group_queries) * (len(member_idx) + k) // _MAX_BATCH_ELEMENTS + 1,
        ):
            offsets = np.square(queries[batch] - members[member_idx[0]]).sum(
                axis=1, keepdims=True
            )
            sq_distances = np.hstack(
                [
                    best_distances[batch],
                    _squared_distances(queries[batch], members[member_idx]) + offsets,
                ]
            )
            indices = np.hstack(
                [
                    best_indices[batch],
                    np.broadcast_to(member_idx, (len(batch), len(member_idx))),
                ]
            )
            top_k = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
            best_indices[batch], best_distances[batch] = (
                np.take_along_axis(array, top_k, axis=1)
                for array in (indices, sq_distances)
            )
    return best_indices


def _squared_distances(queries: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Return squared distances up to a per-query constant. Centring on a member keeps precision in tight clusters."""
    queries = queries - members[0]
    members = members - members[0]
    return np.square(members).sum(axis=1) - 2 * queries @ members.T


def _top_k_per_group(
    rows: DataFrame, group: str, order_by: list[str], k: int
) -> DataFrame:
    """Keep the first ``k`` rows per group. Spark applies the limit before the shuffle, so large groups are cheap."""
    position = row_number().over(Window.partitionBy(group).orderBy(*order_by))
    return rows.withColumn("position", position).where(col("position") <= k)
