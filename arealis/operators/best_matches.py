"""Exact top-k maximum inner product search without a full cross join.

Candidates with similar directions are grouped into a bounding *box*, whose corners give an upper bound on their scores.
Each query first searches the box with the highest bound. That sets a minimum score, which prunes the remaining boxes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    size,
)

from arealis.kernels.arrays import (
    build_list_array,
    expand_run_lengths,
    flatten_list_array,
)
from arealis.operators.joins import split_hot_keys
from arealis.operators.ranking import number_rows
from arealis.operators.vectors import as_matrix
from arealis.runtime import materialise, materialise_with_metrics

BOX_CANDIDATES = 1_000
# All box corners are sent to every task. Above this many values, the box size grows instead of the box count.
MAX_BOUNDING_BOX_VALUES = 200_000
BATCH_QUERIES = 256


def top_k_matches(
    queries: DataFrame, candidates: DataFrame, k: int, decimals: int = 9
) -> DataFrame:
    """Return the top ``k`` candidates for each query, or all of them if there are fewer.

    Both inputs have a unique ``key``, a ``vector`` of finite doubles and a list of ``tags``. Candidates that share a
    tag with the query are excluded. Returns ``key``, a 1-based ``position``, ``match`` (the candidate's key), ``score``
    and ``rounded`` (the score rounded to ``decimals``). Matches are ranked by ``rounded``, with ties broken by lower key.
    """
    boxed, low, high = _assign_bounding_boxes(
        candidates.select("key", "vector", "tags")
    )
    best_box = explode(_boxes_to_search(low, high, lit(None).cast("double")))
    queries = materialise(
        queries.select("key", "vector", "tags", best_box.alias("box"))
    )
    initial_matches = materialise(
        _top_k_per_query(_search(queries, boxed, k, decimals), k)
    )

    min_scores = initial_matches.where(col("position") == k).select(
        "key", (col("rounded") - 10.0**-decimals).alias("floor")
    )
    other_boxes = array_remove(
        _boxes_to_search(low, high, coalesce("floor", lit(-math.inf))), col("box")
    )
    routed_queries = materialise(
        queries.join(min_scores, "key", "left")
        .withColumn("box", other_boxes)
        .drop("floor")
    )
    extra_matches = _search(
        routed_queries.withColumn("box", explode("box")), boxed, k, decimals
    )
    return _top_k_per_query(
        initial_matches.drop("position").unionByName(extra_matches), k
    )


def _assign_bounding_boxes(
    candidates: DataFrame,
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Add ``box`` by the index and value of each vector's largest component, and return each box's min/max corners."""
    sort_keys = [
        expr("array_position(vector, array_max(vector))"),
        array_max("vector"),
        "key",
    ]
    numbered, metrics = materialise_with_metrics(
        number_rows(candidates, sort_keys, "number"),
        n=count("*"),
        width=F.max(size("vector")),
    )
    n_dims = metrics["width"] or 1
    rows_per_core = (
        metrics["n"] // candidates.sparkSession.sparkContext.defaultParallelism
    )
    box_size = max(
        min(BOX_CANDIDATES, rows_per_core + 1),
        math.ceil(metrics["n"] * n_dims / MAX_BOUNDING_BOX_VALUES),
    )
    boxed = numbered.selectExpr(
        *candidates.columns, f"(number - 1) div {box_size} as box"
    )
    ranges = (
        boxed.select("box", posexplode("vector"))
        .groupBy("box", "pos")
        .agg(F.min("col"), F.max("col"))
    )
    corners = (
        ranges.toArrow()
        .sort_by([("box", "ascending"), ("pos", "ascending")])
        .columns[2:]
    )
    return boxed, *(corner.to_numpy().reshape(-1, n_dims) for corner in corners)


def _boxes_to_search(low: np.ndarray, high: np.ndarray, min_score: Column) -> Column:
    """Return all boxes whose upper bound reaches ``min_score``, or the box with the highest bound if it is null."""

    def select_boxes(vectors: pa.Array, min_scores: np.ndarray) -> pa.Array:
        matrix = as_matrix(vectors, low.shape[1])
        upper_bounds = matrix.clip(min=0) @ high.T + matrix.clip(max=0) @ low.T
        is_best = np.arange(len(low)) == upper_bounds.argmax(axis=1)[:, None]
        is_selected = np.where(
            np.isnan(min_scores[:, None]), is_best, upper_bounds >= min_scores[:, None]
        )
        return build_list_array(
            pa.array(np.nonzero(is_selected)[1]), is_selected.sum(axis=1)
        )

    @arrow_udf("array<bigint>")
    def select_boxes_udf(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
        chunks = [
            select_boxes(vectors[rows], min_scores[rows].to_numpy(zero_copy_only=False))
            for rows in _batch_slices(len(vectors))
        ]
        return pa.concat_arrays(chunks)

    return (
        select_boxes_udf.asNondeterministic()("vector", min_score)
        if len(low)
        else array().cast("array<bigint>")
    )


def _search(visitors: DataFrame, boxed: DataFrame, k: int, decimals: int) -> DataFrame:
    """Find the top ``k`` matches per block of its box for each query in ``visitors``, splitting hot boxes across tasks."""

    def search_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("key")
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        n_dims = len(candidates["vector"][0]) if len(candidates) else 0
        matrix = as_matrix(candidates["vector"], n_dims)
        for rows in _batch_slices(len(queries) if len(candidates) else 0):
            scores = as_matrix(queries["vector"][rows], n_dims) @ matrix.T
            is_eligible = ~_tag_overlap_mask(
                queries["tags"][rows].combine_chunks(),
                candidates["tags"].combine_chunks(),
            )
            query_idx, match_idx = np.nonzero(
                _top_k_mask(np.where(is_eligible, scores.round(decimals), -np.inf), k)
                & is_eligible
            )
            matches.append(
                (query_idx + rows.start, match_idx, scores[query_idx, match_idx])
            )
        query_idx, match_idx, score = map(np.concatenate, zip(*matches))
        columns = [
            queries["key"].take(query_idx),
            candidates["key"].take(match_idx),
            score,
            score.round(decimals),
        ]
        return pa.table(columns, ["key", "match", "score", "rounded"])

    schema = f"key {dict(visitors.dtypes)['key']}, match {dict(boxed.dtypes)['key']}, score double, rounded double"
    visitors, boxed, keys = split_hot_keys(visitors, boxed, ["box"], "key")
    return (
        visitors.groupBy(keys)
        .cogroup(boxed.groupBy(keys))
        .applyInArrow(search_block, schema)
    )


def _tag_overlap_mask(tags: pa.Array, other_tags: pa.Array) -> np.ndarray:
    distinct_tags = tags.flatten().drop_null().unique()

    def encode_multi_hot(tag_lists: pa.Array) -> np.ndarray:
        values, sizes = flatten_list_array(tag_lists)
        matrix = np.zeros((len(tag_lists), len(distinct_tags) + 1), np.float32)
        matrix[
            expand_run_lengths(sizes)[0],
            pc.index_in(values, distinct_tags).fill_null(-1).to_numpy(),
        ] = 1
        return matrix[:, :-1]

    return encode_multi_hot(tags) @ encode_multi_hot(other_tags).T > 0


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row, breaking ties by lower index."""
    cutoff = np.partition(scores, cutoff_idx := max(scores.shape[1] - k, 0), axis=1)[
        :, [cutoff_idx]
    ]
    is_above = scores > cutoff
    is_tied = scores == cutoff
    return is_above | (
        is_tied
        & (np.cumsum(is_tied, axis=1) <= k - is_above.sum(axis=1, keepdims=True))
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    position = row_number().over(
        Window.partitionBy("key").orderBy(desc("rounded"), "match")
    )
    return matches.withColumn("position", position).where(col("position") <= k)


def _batch_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + BATCH_QUERIES) for start in range(0, n_rows, BATCH_QUERIES)
    )
