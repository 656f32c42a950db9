"""Null-safe, skew-tolerant joins and per-group operations that never require a group to fit in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    lit,
    min_by,
    struct,
    try_divide,
    xxhash64,
)

from arealis.runtime import (
    repartition_by_size,
    materialise_with_count,
    materialise_with_metrics,
    get_task_count,
)

MAX_BLOCK_ROWS = 4_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's key columns.

    The join never shares a shuffle with an aggregation on the same keys, so adaptive query execution (AQE) can split
    skewed keys. A plain join of rows to their own group totals does share the shuffle, and is never split.
    """
    key_aliases = {key: f"right_{key}" for key in keys}
    condition = expr(
        " and ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def distinct_new_rows(
    rows: DataFrame, existing: DataFrame, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows that are not in ``existing``, range-partitioned by ``order_by``.

    Both inputs are scanned several times, but full rows are shuffled only once. A large ``existing`` is first filtered
    to the rows whose hash also occurs in ``rows``.
    """
    columns = rows.columns
    n_rows = rows.count()
    n_existing = existing.count()
    if n_existing > n_rows / 2:
        row_hash = xxhash64(*columns)
        hashes = rows.select(row_hash, lit(False)).union(
            existing.select(row_hash, lit(True))
        )
        hashes = repartition_by_size(
            hashes.toDF("row_hash", "known"), 2 * (n_rows + n_existing), "row_hash"
        )
        hash_stats = hashes.groupBy("row_hash").agg(
            expr("count_if(known) n_known"), expr("every(known) only_known")
        )
        shared_hashes, metrics = materialise_with_metrics(
            hash_stats.where("n_known > 0 and not only_known"), n=F.sum("n_known")
        )
        existing = existing.join(
            shared_hashes.select("row_hash"), row_hash == col("row_hash"), "left_semi"
        )
        n_existing = metrics["n"] or 0
    combined = rows.selectExpr("*", "false as known").unionByName(
        existing.selectExpr(*columns, "true as known")
    )
    combined = repartition_by_size(
        combined,
        len(columns) * (n_rows + n_existing),
        *dict.fromkeys([*order_by, *columns]),
        by_range=True,
    )
    return (
        combined.groupBy(*columns)
        .agg(bool_or("known").alias("known"))
        .where("not known")
        .drop("known")
    )


def split_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    dealt_by: str,
    pair_cost: float = 1,
    weight: str = "1",
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of a many-to-many join, whose cost per key is the product of its row counts on both sides.

    AQE only considers byte sizes, so it would not split such keys and would coalesce small but expensive partitions.
    Instead, both sides of a hot key are hashed into blocks, and each row is replicated for every block of the other
    side. Returns the co-partitioned sides and the join keys, on which every pair matches exactly once. Both inputs are
    scanned twice.

    ``dealt_by`` is the column hashed for the salt. It must exist on both sides, distinguish rows within a key, and be
    deterministic across task retries, which a sum of doubles may not be. ``pair_cost`` is the cost of a pair relative
    to a simple comparison; higher values give smaller blocks. ``weight`` is a SQL expression for how many rows each row
    counts as, for use when rows vary in size.
    """
    keys, block_rows = list(keys), math.ceil(MAX_BLOCK_ROWS / math.sqrt(pair_cost))
    row_weights = left.selectExpr(*keys, f"{weight} as on_left", "0 as on_right").union(
        right.selectExpr(*keys, "0", weight)
    )
    block_counts = row_weights.groupBy(*keys).agg(
        expr(f"ceil(sum(on_left) / {block_rows}) as left_blocks"),
        expr(f"ceil(sum(on_right) / {block_rows}) as right_blocks"),
    )
    hot_keys, n_hot_keys = materialise_with_count(
        block_counts.where("left_blocks * right_blocks > 1")
    )

    def salt_and_replicate(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return rows.join(hot_keys, keys, "left").selectExpr(
            *rows.columns,
            f"pmod(xxhash64({dealt_by}), coalesce({side}_blocks, 1)) as {side}_block",
            f"explode(sequence(0, coalesce({other_side}_blocks, 1) - 1)) as {other_side}_block",
        )

    if n_hot_keys:
        left = salt_and_replicate(left, "left", "right")
        right = salt_and_replicate(right, "right", "left")
        keys += ["left_block", "right_block"]
    n_partitions = get_task_count(left.sparkSession)
    return (
        left.repartition(n_partitions, *keys),
        right.repartition(n_partitions, *keys),
        keys,
    )


def with_group_share(
    rows: DataFrame, value_col: str, within: Sequence[str], name: str
) -> DataFrame:
    """Add each value's share of its group total, or null if the total is 0. ``rows`` is scanned twice.

    Totals are aggregated and joined back, because a window function would send a whole group to one task.
    """
    totals = rows.groupBy(*within).agg(F.sum(value_col).alias("group_total"))
    return (
        join_null_safe(rows, totals, within)
        .withColumn(name, try_divide(value_col, "group_total"))
        .drop("group_total")
    )


def first_per_group(
    rows: DataFrame, within: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group by ``order_by``, using an aggregation that combines on the map side."""
    value_cols = [name for name in rows.columns if name not in within]
    first_rows = rows.groupBy(*within).agg(
        min_by(struct(*value_cols), struct(*order_by)).alias("best")
    )
    return first_rows.select(
        *(name if name in within else f"best.{name}" for name in rows.columns)
    )
