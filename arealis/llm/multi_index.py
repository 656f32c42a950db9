"""Approximate nearest-neighbour search by inner product with an inverted multi-index (Babenko and Lempitsky 2012)."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from arealis.llm.exchange import Batches
from arealis.llm.kernels.arrays import sizes_to_bounds, run_bounds
from arealis.llm.kernels.quantiser import (
    ROUNDING_TOLERANCE,
    VectorBatch,
    ProductQuantiser,
    vectors_to_matrix,
    iter_cells_by_distance,
    rerank,
)
from arealis.llm.staging import stage
from arealis.operators.joins import MAX_BLOCK_ROWS, split_hot_keys
from arealis.runtime import collect_bounded, get_task_count
from arealis.sources.store import DatasetStore

logger = logging.getLogger(__name__)

MAX_CENTROIDS = 1024
SAMPLE_PER_CENTROID = 100
# Target number of vector components (rows x dimensions) per shard, and per batch of queries reranked together.
SHARD_NUMBERS, BATCH_NUMBERS = 1 << 22, 1 << 17
ENTRIES_PER_CHUNK = 64

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "variant": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class MultiIndex:
    """A vector index of staged ``entries`` (``id``, ``vector``, ``cell``) and the distinct id count of each cell.

    Indexed rows and queries are skipped if the id is null, or if the vector is null, empty, all zeros or has a null or
    non-finite component. Shorter vectors are zero-padded. Duplicate rows count once, while rows that share only an id
    are treated as different vectors. Other columns are ignored. An empty index or query table gives an empty result.
    """

    quantiser: ProductQuantiser
    entries: DataFrame
    cell_sizes: np.ndarray
    columns: tuple[str, str]

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        cell_entries: int = 16,
        max_sample: int = 50_000,
    ) -> MultiIndex:
        """Build an index with about ``cell_entries`` rows per cell, capped at ``MAX_CENTROIDS`` centroids per subspace.

        Centroids are fitted on a hash-based sample of ``SAMPLE_PER_CENTROID`` rows each, up to ``max_sample`` in total.
        """
        vectors_df = _select_valid_vectors(df, id_column, vector_column)
        n_rows, width = vectors_df.selectExpr(
            "count(*)", "greatest(max(size(vector)), 2)"
        ).first()
        n_centroids = min(math.isqrt(n_rows // cell_entries) + 1, MAX_CENTROIDS)
        sample = _sample_by_hash(
            vectors_df, min(SAMPLE_PER_CENTROID * n_centroids, max_sample), n_rows
        )
        quantiser = ProductQuantiser.fit(
            vectors_to_matrix(sample["vector"], width), n_centroids
        )
        return cls._over(
            quantiser, _assign_cells(vectors_df, quantiser), (id_column, vector_column)
        )

    def extended(self, df: DataFrame) -> MultiIndex:
        """Return a new index with ``df`` appended under the same centroids, without reading or moving existing vectors.

        Rows distributed differently from the training sample concentrate in a few cells. This skew slows down searches,
        but recall is preserved because the probe depth is re-estimated.
        """
        vectors_df = _select_valid_vectors(df, *self.columns)
        quantiser = self.quantiser.widened(
            vectors_df.selectExpr("max(size(vector))").first()[0] or 0
        )
        return self._over(
            quantiser,
            self.entries.unionByName(_assign_cells(vectors_df, quantiser)),
            self.columns,
        )

    def save(self, folder: str) -> None:
        """Write the index to a folder that does not already contain one. A partially written index cannot be loaded."""
        store = DatasetStore(self.entries.sparkSession, folder)
        store.require_absent("entries")
        codebooks = [pa.array([codebook.tolist()]) for codebook in self.quantiser]
        store.save(
            "centroids",
            store.spark.createDataFrame(
                pa.table(codebooks, names=ProductQuantiser._fields)
            ),
        )
        store.save("entries", self.entries, notes={"columns": self.columns})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> MultiIndex:
        store = DatasetStore(spark, folder)
        entries = store.load("entries")
        columns = tuple(store.notes("entries")["columns"])
        [codebooks] = collect_bounded(
            store.load("centroids"), 1, "quantisers"
        ).to_pylist()
        return cls._over(
            ProductQuantiser(
                **{name: np.array(codebook) for name, codebook in codebooks.items()}
            ),
            entries,
            columns,
        )

    @classmethod
    def _over(
        cls, quantiser: ProductQuantiser, entries: DataFrame, columns: tuple[str, str]
    ) -> MultiIndex:
        cells, counts = (
            entries.groupBy("cell").agg(count_distinct("id")).toArrow().columns
        )
        cell_sizes = np.zeros(quantiser.n_cells, np.int64)
        cell_sizes[cells.to_numpy()] = counts.to_numpy()
        return cls(quantiser, entries, cell_sizes, columns)

    def depth_for(
        self, queries: DataFrame, k: int, recall: float = 0.95, n_trials: int = 200
    ) -> int:
        """Estimate how many cells a search must probe to reach the target ``recall`` of the ``k`` nearest neighbours.

        The ground truth for a hash-based sample of ``n_trials`` queries comes from one brute-force scan of all entries.
        """
        quantiser = self.quantiser
        queries_df = _select_valid_vectors(queries, *self.columns)
        trials = VectorBatch.read(
            _sample_by_hash(queries_df, n_trials, queries_df.count()), quantiser.width
        )
        scan = partial(_brute_force_search, trials=trials, k=k)
        ground_truth_df = _top_k_per_query(
            self.entries.mapInArrow(
                scan, "trial long, vec_id long, score double, cell int"
            ),
            ["trial"],
            k,
        )
        trial_idx, cells = (
            column.to_numpy()
            for column in ground_truth_df.select("trial", "cell").toArrow().columns
        )
        if not len(trial_idx):
            return 1
        depths = np.empty(len(trial_idx), np.int64)
        for i, subspace_distances in enumerate(
            zip(*quantiser.distances(trials.vectors))
        ):
            cell_distances = np.add.outer(*subspace_distances).ravel()
            trial_mask = trial_idx == i
            depths[trial_mask] = (
                np.searchsorted(
                    np.sort(cell_distances), cell_distances[cells[trial_mask]]
                )
                + 1
            )
        depth = int(np.quantile(depths, recall, method="higher"))
        logger.info(
            "%d of %d cells give a recall of %.3f",
            depth,
            quantiser.n_cells,
            np.mean(depths <= depth),
        )
        return depth

    def search(self, queries: DataFrame, k: int, depth: int | None = None) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query, excluding entries with the query's own id.

        Each query probes cells in order of the summed distance to their two centroids. It probes ``depth`` cells
        (estimated by :meth:`depth_for` by default), and continues until it has enough candidates. The query and its
        search radius are then sent only to the shards containing those cells, where candidates are reranked on the
        original vectors. Hot shards, with very many entries or queries, are split into blocks.

        Returns ``query_id``; ``rank``, 1-based with ties broken by the smaller id; ``vec_id``; and ``score``, the inner
        product in double precision.
        """
        quantiser = self.quantiser
        depth = depth or self.depth_for(queries, k)
        shards = self._shards()

        @arrow_udf("int")
        def lookup_shard(cells: pa.Array) -> pa.Array:
            return pa.array(shards[cells.to_numpy()])

        queries_df = _select_valid_vectors(queries, *self.columns).withColumn(
            "variant", xxhash64("vector")
        )
        queries_df = queries_df.repartition(
            max(self._cores, len(np.unique(shards))), "id", "variant"
        ).distinct()
        plan_probes = partial(
            _plan_probes,
            quantiser=quantiser,
            sizes=self.cell_sizes,
            shards=shards,
            depth=depth,
            k=k,
        )
        routes_df = stage(
            queries_df.mapInArrow(
                plan_probes,
                f"{queries_df.schema.toDDL()}, reach double, shards array<int>",
            )
        )
        probes_df = routes_df.withColumn("shard", explode("shards")).drop("shards")
        entries_df = self.entries.withColumn("shard", lookup_shard("cell"))
        join_sides = (
            side.withColumn("lot", xxhash64("id", "vector"))
            for side in (probes_df, entries_df)
        )
        # Matrix multiplication makes pairs cheap, so only memory limits block size: allow twice a typical shard's rows.
        pair_cost = (MAX_BLOCK_ROWS * quantiser.width / (2 * SHARD_NUMBERS)) ** 2
        probes_df, entries_df, join_keys = split_hot_keys(
            *join_sides, ["shard"], "lot", pair_cost
        )
        cogrouped = probes_df.groupBy(join_keys).cogroup(entries_df.groupBy(join_keys))
        candidates_df = cogrouped.applyInArrow(
            lambda left, right: _search_shard(left, right, quantiser, k),
            from_arrow_schema(_RESULT_SCHEMA),
        )
        return _top_k_per_query(candidates_df, ["query_id", "variant"], k).select(
            "query_id", "rank", "vec_id", "score"
        )

    @property
    def _cores(self) -> int:
        return self.entries.sparkSession.sparkContext.defaultParallelism

    def _shards(self) -> np.ndarray:
        """Map each cell to a shard. Shards are cell ranges with similar entry counts, at least one per core."""
        cell_offsets = sizes_to_bounds(self.cell_sizes)
        entries_per_shard = (
            min(SHARD_NUMBERS // self.quantiser.width, cell_offsets[-1] // self._cores)
            + 1
        )
        shard_idx = cell_offsets[:-1] // entries_per_shard
        return _balanced_partition_keys(
            self.entries.sparkSession, int(shard_idx[-1]) + 1
        )[shard_idx]


def _balanced_partition_keys(spark: SparkSession, n_keys: int) -> np.ndarray:
    """Return keys that hash to shuffle partitions round-robin. Consecutive integers would be distributed unevenly."""
    n_tasks = get_task_count(spark)
    keys_df = spark.range(2 * n_keys + 20 * n_tasks).selectExpr("int(id) as key")
    partition_rank = row_number().over(
        Window.partitionBy(pmod(F.hash("key"), lit(n_tasks))).orderBy("key")
    )
    return (
        keys_df.withColumn("turn", partition_rank)
        .orderBy("turn", "key")
        .limit(n_keys)
        .toArrow()["key"]
        .to_numpy()
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    ids = col(f"`{id_column}`").cast("long")
    vector = col(f"`{vector_column}`")
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    valid_df = df.where(
        ids.isNotNull() & is_finite & exists(vector, lambda component: component != 0)
    )
    return valid_df.select(ids.alias("id"), vector.alias("vector"))


def _assign_cells(vectors_df: DataFrame, quantiser: ProductQuantiser) -> DataFrame:
    @arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(quantiser.cells(vectors_to_matrix(vectors, quantiser.width)))

    return stage(vectors_df.withColumn("cell", assign_cell("vector")))


def _sample_by_hash(vectors_df: DataFrame, sample_size: int, n_rows: int) -> pa.Table:
    """Collect a deterministic sample. Pre-filtering limits the rows transferred to a few times ``sample_size``."""
    hash_fraction = pmod(xxhash64("id", "vector"), lit(1 << 52)) / (1 << 52)
    return (
        vectors_df.where(hash_fraction * n_rows < 2 * sample_size + 50)
        .orderBy(hash_fraction)
        .limit(sample_size)
        .toArrow()
    )


def _top_k_per_query(
    candidates_df: DataFrame, query_keys: list[str], k: int
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(query_keys).orderBy(desc("score"), "vec_id")
    )
    return candidates_df.withColumn("rank", rank).where(col("rank") <= k)


def _brute_force_search(batches: Batches, trials: VectorBatch, k: int) -> Batches:
    all_trials = np.arange(len(trials.ids))
    for batch in batches:
        entries = VectorBatch.read(batch, trials.vectors.shape[1])
        entries = entries.take(rows := entries.contenders(k))
        probes = (
            (all_trials, slice(start, start + ENTRIES_PER_CHUNK))
            for start in range(0, len(rows), ENTRIES_PER_CHUNK)
        )
        trial_idx, entry_idx, scores = rerank(trials, entries, probes, k)
        cells = batch["cell"].take(rows[entry_idx])
        yield pa.record_batch(
            {
                "trial": trial_idx,
                "vec_id": entries.ids[entry_idx],
                "score": scores,
                "cell": cells,
            }
        )


def _plan_probes(
    batches: Batches,
    quantiser: ProductQuantiser,
    sizes: np.ndarray,
    shards: np.ndarray,
    depth: int,
    k: int,
) -> Batches:
    """Add each query's search radius (``reach``, the summed distance of its last probed cell) and target ``shards``."""
    cell_sizes = sizes.tolist()
    for batch in batches:
        radii, target_shards = [], []
        for first_dists, second_dists in zip(
            *quantiser.distances(vectors_to_matrix(batch["vector"], quantiser.width))
        ):
            cells, n_candidates = [], 0
            for n_probed, (distance, cell) in enumerate(
                iter_cells_by_distance(first_dists, second_dists), 1
            ):
                if cell_sizes[cell]:
                    cells.append(cell)
                    n_candidates += cell_sizes[cell]
                if n_probed >= depth and n_candidates > k:
                    break
            radii.append(
                distance
                + ROUNDING_TOLERANCE
                * (np.abs(first_dists).max() + np.abs(second_dists).max())
            )
            target_shards.append(np.unique(shards[cells]))
        with_radius = batch.append_column("reach", pa.array(radii, pa.float64()))
        yield with_radius.append_column(
            "shards", pa.array(target_shards, pa.list_(pa.int32()))
        )


def _search_shard(
    query_table: pa.Table, entry_table: pa.Table, quantiser: ProductQuantiser, k: int
) -> pa.Table:
    entry_table = entry_table.sort_by("cell")
    entries = VectorBatch.read(entry_table, quantiser.width)
    entries = entries.take(rows := entries.contenders(k))
    first_codes, second_codes = np.divmod(
        entry_table["cell"].to_numpy()[rows], len(quantiser.second)
    )
    chunks = list(
        pairwise(
            run_bounds(
                first_codes, second_codes, np.arange(len(rows)) // ENTRIES_PER_CHUNK
            ).tolist()
        )
    )

    def iter_probes(
        queries: VectorBatch, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, slice]]:
        first_dists, second_dists = (
            np.ascontiguousarray(dists.T)
            for dists in quantiser.distances(queries.vectors)
        )
        for start, end in chunks:
            yield np.flatnonzero(
                first_dists[first_codes[start]] + second_dists[second_codes[start]]
                <= radii
            ), slice(start, end)

    results = []
    for batch in query_table.combine_chunks().to_batches(
        BATCH_NUMBERS // quantiser.width + 1
    ):
        queries = VectorBatch.read(batch, quantiser.width)
        query_idx, entry_idx, scores = rerank(
            queries, entries, iter_probes(queries, batch["reach"].to_numpy()), k
        )
        columns = [
            queries.ids[query_idx],
            batch["variant"].take(query_idx),
            entries.ids[entry_idx],
            scores,
        ]
        results.append(pa.record_batch(columns, _RESULT_SCHEMA))
    return pa.Table.from_batches(results, _RESULT_SCHEMA)
