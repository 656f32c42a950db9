"""Exact set similarity self-join on a Jaccard threshold, without comparing all pairs.

Prefix filtering (Xiao et al. 2008): with items ordered by ascending frequency, two similar sets must share items in
their prefixes, which get shorter as the set sizes diverge. Items are partitioned into few enough groups that two shared
items must fall in the same group (Wang et al. 2016). A bitmap signature then bounds the overlap (Sandes et al. 2020),
so few candidates need full verification. Identical sets are deduplicated before the search.

Sets are partitioned into blocks by size band, and each task matches two blocks with compatible bands. When items are
frequent, candidate pairs far outnumber them, so candidates are verified in the task that generates them and are never
shuffled or stored. Each set is shuffled as one row of four bytes per item, which must fit in a task's memory.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array

from arealis.kernels.sets import RankedSets, overlaps
from arealis.operators.joins import join_null_safe, split_hot_keys
from arealis.operators.ranking import number_rows
from arealis.runtime import materialise

BANDS_PER_DOUBLING = 4
# For block sizing: the number of items that count as one row, and the overhead of a set's other columns, in items.
ITEMS_PER_ROW, SET_OVERHEAD = 1_000, 16

_BANDS = ["low_band", "high_band"]


def similar_sets(
    members: DataFrame, key: str, item: str, threshold: float
) -> DataFrame:
    """Return similar pairs ``key < other`` with ``n_shared`` and ``jaccard``, given distinct (set key, item) rows."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    members = materialise(
        members.select(col(key).alias("key"), col(item).alias("item"))
    )
    ranks = number_rows(members.groupBy("item").count(), ["count", "item"], "rank")
    sets = materialise(
        _summarise_sets(
            members.join(ranks, "item").selectExpr("key", "int(rank) as rank")
        )
    )

    canonical_keys = sets.groupBy("fingerprint").agg(F.min("key").alias("original"))
    key_mapping = materialise(
        join_null_safe(sets, canonical_keys, ["fingerprint"]).select("key", "original")
    )
    distinct_sets = sets.join(
        materialise(key_mapping.where("key != original").select("key")),
        "key",
        "left_anti",
    )

    candidates = _meetings(distinct_sets, threshold * (1 - 1e-9)).where(
        "(other_size, other) < (size, key)"
    )
    scored = candidates.selectExpr(
        "key",
        "other",
        "n_shared",
        "n_shared / (size + other_size - n_shared) as jaccard",
    )
    self_pairs = distinct_sets.selectExpr(
        "key", "key as other", "size as n_shared", "1D as jaccard"
    )
    pairs = scored.where(col("jaccard") >= threshold).unionByName(self_pairs)
    return _expand_duplicate_sets(pairs, key_mapping).withColumnRenamed("key", key)


def _expand_duplicate_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand each pair of deduplicated sets into all pairs of their duplicates."""
    for side in ("key", "other"):
        pairs = pairs.join(
            sets.selectExpr(f"original as {side}", f"key as {side}_copy"), side
        )
    return pairs.where("key != other or key_copy < other_copy").selectExpr(
        "least(key_copy, other_copy) as key",
        "greatest(key_copy, other_copy) as other",
        "n_shared",
        "jaccard",
    )


def _summarise_sets(members: DataFrame) -> DataFrame:
    """Return each set's ``size``, 128-bit ``fingerprint`` and ranks, delta-encoded as ``gaps`` to compress well."""
    fingerprint = expr(
        "struct(bit_xor(xxhash64(rank, 1)) as high, bit_xor(xxhash64(2, rank)) as low) as fingerprint"
    )
    ranks = sort_array(collect_list("rank")).alias("ranks")
    sets = members.groupBy("key").agg(count("*").alias("size"), fingerprint, ranks)
    gaps = (
        "transform(ranks, (rank, i) -> rank - coalesce(get(ranks, i - 1), 0)) as gaps"
    )
    return sets.selectExpr("key", "size", "fingerprint", gaps)


def _meetings(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``n_shared`` and both sizes for candidate pairs that pass all filters, where ``other_size <= size``."""

    def band_sql(size: str) -> str:
        return f"floor({BANDS_PER_DOUBLING} * log2({size}))"

    def match_blocks(larger: pa.Table, smaller: pa.Table) -> pa.Table:
        left, right = (
            RankedSets.read(side["gaps"].combine_chunks()) for side in (larger, smaller)
        )
        left_idx, right_idx, n_shared = overlaps(left, right, threshold)
        columns = [
            larger["key"].take(left_idx),
            smaller["key"].take(right_idx),
            left.sizes[left_idx],
            right.sizes[right_idx],
            n_shared,
        ]
        return pa.table(columns, ["key", "other", "size", "other_size", "n_shared"])

    band = band_sql("size")
    min_band = band_sql(f"ceil(size * {threshold!r}D)")
    max_band = band_sql(f"floor(size / {threshold!r}D)")
    sets, key_type = sets.select("key", "size", "gaps"), dict(sets.dtypes)["key"]
    larger = sets.selectExpr(
        "*",
        f"explode(sequence({min_band}, {band})) as low_band",
        f"{band} as high_band",
    )
    smaller = sets.selectExpr(
        "*",
        f"{band} as low_band",
        f"explode(sequence({band}, {max_band})) as high_band",
    )
    smaller = smaller.toDF(
        *smaller.columns
    )  # re-alias: the two sides of a cogroup must not share column references
    weight = f"(size + {SET_OVERHEAD}) / {ITEMS_PER_ROW}"
    larger, smaller, keys = split_hot_keys(
        larger, smaller, _BANDS, "key", weight=weight
    )
    schema = f"key {key_type}, other {key_type}, size bigint, other_size bigint, n_shared bigint"
    return (
        larger.groupBy(*keys)
        .cogroup(smaller.groupBy(*keys))
        .applyInArrow(match_blocks, schema)
    )
