"""Interleaves sources at target weights using proportionate-fair (Pfair) scheduling (Baruah et al. 1996).

Block ``i`` of a source with weight ``w`` is released at slot ``floor(i / w)`` and due before ``ceil((i + 1) / w)``.
Earliest-deadline-first scheduling meets every deadline, so each source deviates from its target share of any prefix by
less than one block. Tasks schedule disjoint slot ranges, and a join then assigns documents to the scheduled blocks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from arealis.llm.documents import ddl_to_arrow_schema, non_conflicting_columns
from arealis.llm.staging import get_shuffle_partitions
from arealis.operators.joins import join_null_safe
from arealis.runtime import collect_bounded

SCHEDULE_SCHEMA = "slot long, index long, block long, release long, deadline long"
MAX_SOURCES = 100_000
MAX_CELL_ROWS = 100_000
STRETCH_SLOTS = 20_000

_MAX_SLOT = 2**63 - 1


def temperature_weights(
    docs: DataFrame, temperature: float = 2.0, source_col: str = "source"
) -> dict[str | None, float]:
    """Weight each source by ``doc_count ** (1 / temperature)`` to upsample small ones. Null counts as a source."""
    return {
        name: size ** (1 / temperature)
        for name, size in _count_by_source(
            docs.select(_source_name_column(source_col))
        ).items()
    }


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    block_docs: int = 8,
    n_blocks: int | None = None,
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Build a mixture of ``n_blocks`` blocks, by default enough to match the weighted sources' total document count.

    Each source is randomly ordered by ``seed`` and split into blocks of ``block_docs`` documents. A source with too few
    documents for its weight repeats for further epochs, and one with too many is downsampled. Weights need not sum to
    1 and are never rounded. Passing more than ``MAX_SOURCES`` weights raises ``ValueError``.

    Returns one row per use of a document, adding ``weight`` and the zero-based ``epoch``, ``block`` (within the
    source), the block's ``release``, ``deadline`` and ``slot``, and the document's ``position`` in the mixture.
    Unsampled documents, including those from unweighted sources, appear once with a null position. The weight of a
    source with no documents is redistributed among the others. The ``None`` key sets the weight of the null source.
    Text may be null or absent. Rows are not deduplicated; rows that share an id are sampled consecutively.
    """
    if block_docs < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "blocks must hold a document, and weights must be finite and not negative"
        )
    if len(weights) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES:,} sources")
    spark = docs.sparkSession
    weighted_sources_df = _create_source_table(
        spark,
        "name string",
        [(name,) for name, weight in weights.items() if weight > 0],
    )
    source_sizes = _count_by_source(
        join_null_safe(
            docs.select(_source_name_column(source_col)), weighted_sources_df, ["name"]
        )
    )
    shares = weights_to_integer_shares([weights[name] for name in source_sizes])
    total_shares = sum(shares)
    n_blocks = (
        _ceil_div(sum(source_sizes.values()), block_docs)
        if n_blocks is None
        else n_blocks
    )
    source_rows = [
        (
            name,
            index,
            size,
            share / total_shares,
            _ceil_div(n_blocks * share, total_shares) * block_docs,
        )
        for index, ((name, size), share) in enumerate(zip(source_sizes.items(), shares))
    ]
    sources_df = _create_source_table(
        spark,
        "name string, index long, size long, weight double, released long",
        source_rows,
    )

    # Hash rows with a null id by content; otherwise they would all be ranked in a single task.
    sort_hash = xxhash64(
        "row.doc_id", when(isnull("row.doc_id"), col("row").cast("string")), lit(seed)
    )
    df = docs.select(
        struct("*").alias("row"), _source_name_column(source_col)
    ).withColumn("lot", sort_hash)
    df = join_null_safe(
        _rank_in_source(df, max(source_sizes.values(), default=0)),
        sources_df,
        ["name"],
        "left",
    )
    samples_df = df.selectExpr(
        "*",
        "explode(sequence(0L, greatest((released - 1 - rank) div size, 0))) as epoch",
    )
    samples_df = samples_df.selectExpr(
        "*",
        "coalesce(epoch * size, 0) + rank as draw",
        f"draw div {block_docs} as block",
    )
    # The schedule grows with the corpus, so it is never broadcast. A source's last released block may have no slot.
    scheduled_df = samples_df.join(
        pfair_schedule(spark, shares, n_blocks).hint("merge"),
        ["index", "block"],
        "left",
    )
    scheduled_df = scheduled_df.where("slot is not null or epoch = 0")
    added_cols = {
        "weight": "coalesce(weight, 0)",
        "epoch": "nvl2(slot, epoch, null)",
        "block": "nvl2(slot, block, null)",
        "release": "release",
        "deadline": "deadline",
        "slot": "slot",
        "position": f"slot * {block_docs} + draw % {block_docs}",
    }
    return scheduled_df.select(
        *non_conflicting_columns(docs, added_cols, "row."),
        *(expr(sql).alias(name) for name, sql in added_cols.items()),
    )


def weights_to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert weights to integers in exactly the same ratio, using each weight's decimal string representation."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = Fraction(
        math.lcm(*(w.denominator for w in exact_weights)),
        math.gcd(*(w.numerator for w in exact_weights)) or 1,
    )
    return [int(w * scale) for w in exact_weights]


def pfair_schedule(
    spark: SparkSession, shares: Sequence[int], n_slots: int
) -> DataFrame:
    """Return each ``slot`` with its source ``index`` and ``block``, and that block's ``release`` and ``deadline``.

    Shares must be positive. The chunk size is at least the period of the lowest-weight source, which bounds the
    warm-up needed for each chunk.
    """
    schema, n_slots = ddl_to_arrow_schema(SCHEDULE_SCHEMA), n_slots if shares else 0
    chunk_size = min(
        max(STRETCH_SLOTS, sum(shares) // min(shares, default=1)), max(n_slots, 1)
    )

    def schedule_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            for slots in batched(
                earliest_deadline_first(
                    shares, start, min(start + chunk_size, n_slots)
                ),
                STRETCH_SLOTS,
            ):
                yield pa.record_batch(list(zip(*slots)), schema)

    n_partitions = max(
        min(_ceil_div(n_slots, chunk_size), get_shuffle_partitions(spark)), 1
    )
    return spark.range(0, n_slots, chunk_size, n_partitions).mapInArrow(
        schedule_chunks, SCHEDULE_SCHEMA
    )


def earliest_deadline_first(
    shares: Sequence[int], start: int, end: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the schedule rows for slots in ``[start, end)``, breaking deadline ties by lowest source index.

    The result matches a run from slot 0, but warm-up only begins at the earliest release of a block due after
    ``start``. All blocks released before then finish by ``start`` and take priority over those due later, so only the
    number still pending matters, not which ones they are.
    """
    total_shares = sum(shares)
    warmup_start = min(
        start * share // total_shares * total_shares // share for share in shares
    )
    scheduled_counts = [warmup_start * share // total_shares for share in shares]
    for index in [
        index
        for index, share in enumerate(shares)
        if warmup_start * share % total_shares
    ][: warmup_start - sum(scheduled_counts)]:
        scheduled_counts[index] += 1

    waiting = sorted(
        (block * total_shares // shares[index], index, block)
        for index, block in enumerate(scheduled_counts)
    )
    released = []
    for slot in range(warmup_start, end):
        while waiting and waiting[0][0] <= slot:
            release, index, block = heapq.heappop(waiting)
            heapq.heappush(
                released,
                (
                    _ceil_div((block + 1) * total_shares, shares[index]),
                    index,
                    block,
                    release,
                ),
            )
        deadline, index, block, release = heapq.heappop(released)
        heapq.heappush(
            waiting, ((block + 1) * total_shares // shares[index], index, block + 1)
        )
        if slot >= start:
            yield slot, index, block, release, min(deadline, _MAX_SLOT)


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def _source_name_column(source_col: str) -> Column:
    return col(f"`{source_col}`").cast("string").alias("name")


def _count_by_source(names_df: DataFrame) -> dict[str | None, int]:
    counts = collect_bounded(
        names_df.groupBy("name").count(), MAX_SOURCES, "sources"
    ).sort_by("name")
    return dict(zip(counts["name"].to_pylist(), counts["count"].to_pylist()))


def _create_source_table(
    spark: SparkSession, ddl: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame with a broadcast hint. Expects at most ``MAX_SOURCES`` rows."""
    schema = ddl_to_arrow_schema(ddl)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return broadcast(spark.createDataFrame(table))


def _rank_in_source(df: DataFrame, max_source_size: int) -> DataFrame:
    """Add a zero-based rank within each source. Rows are bucketed so that no single task sorts an entire source."""
    n_buckets = max(
        4 * get_shuffle_partitions(df.sparkSession),
        math.ceil(max_source_size / MAX_CELL_ROWS),
    )
    # Buckets are contiguous ranges of the sort hash, so the order does not depend on the bucket count.
    df = df.withColumn(
        "cell", expr(f"shiftright(shiftright(lot, 32) * {n_buckets}, 32)")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("name").orderBy("cell")
    ) - col("count")
    offsets_df = (
        df.groupBy("name", "cell")
        .count()
        .select("name", "cell", bucket_offset.alias("earlier"))
    )
    # Spark partitions a null-safe join by these expressions, so the rows are shuffled only once.
    bucket_window = Window.partitionBy(
        coalesce("name", lit("")), isnull("name"), "cell"
    )
    # Break ties between duplicate ids by content hash, so ranks are deterministic across task retries.
    bucket_window = bucket_window.orderBy("lot", xxhash64(col("row").cast("string")))
    join_condition = col("rows.name").eqNullSafe(col("cells.name")) & (
        col("rows.cell") == col("cells.cell")
    )
    joined_df = (
        df.alias("rows")
        .join(offsets_df.alias("cells"), join_condition)
        .select("rows.*", "earlier")
    )
    return joined_df.select(
        "row",
        "name",
        (col("earlier") + row_number().over(bucket_window) - 1).alias("rank"),
    )
