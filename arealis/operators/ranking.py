"""Row numbers and quantile classes over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    when,
)

from arealis.operators.joins import join_null_safe
from arealis.runtime import materialise, materialise_with_metrics


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, or across the whole DataFrame.

    A single range-partitioned sort spreads the rows evenly, splitting large groups across partitions. A row's number is
    its position within its group in its own partition, plus the group's row count in all earlier partitions.
    """
    indexed = df.orderBy(*group_cols, *order_by).withColumns(
        {"place": monotonically_increasing_id(), "slice": spark_partition_id()}
    )
    indexed, metrics = materialise_with_metrics(indexed, last_slice=F.max("slice"))
    if not group_cols and not metrics["last_slice"]:
        return indexed.select(*df.columns, (col("place") + 1).alias(output_col))
    partition_stats = indexed.groupBy(*group_cols, "slice").agg(
        F.max("place").alias("last_place"), count("*").alias("n_rows")
    )
    running_count = F.sum("n_rows").over(
        Window.partitionBy(*group_cols).orderBy("slice")
    )
    offsets = partition_stats.select(
        *group_cols, "slice", (running_count - col("last_place")).alias("shift")
    )
    if group_cols:
        offsets = materialise(
            offsets
        )  # with a known size, small offset tables are broadcast, avoiding a shuffle
    joined = join_null_safe(indexed, offsets, [*group_cols, "slice"])
    return joined.select(*df.columns, (col("place") + col("shift")).alias(output_col))


def quantile_classes(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    output_col: str,
    n_classes: int = 4,
) -> DataFrame:
    """Bin values into 1-based classes by the exact, linearly interpolated quantiles of their group. Nulls stay null.

    Bins are left-closed, so ties share a class and a group's maximum is in the last one. A value reaches a break
    between two adjacent values if and only if it reaches the upper one, so no interpolation is needed.
    """
    ranked = number_rows(df, [col(value_col).asc_nulls_last()], "rank", group_cols)
    counts = ranked.groupBy(*group_cols).agg(count(value_col).alias("n_values"))
    upper_ranks = [
        f"((n_values - 1) * {k} + {n_classes - 1}) div {n_classes} + 1"
        for k in range(1, n_classes)
    ]
    breaks = array(
        *(F.max(when(expr(f"rank = {rank}"), col(value_col))) for rank in upper_ranks)
    )
    breaks = (
        join_null_safe(ranked, counts, group_cols)
        .groupBy(*group_cols)
        .agg(breaks.alias("breaks"))
    )
    n_breaks_reached = size(F.filter("breaks", lambda bound: bound <= col(value_col)))
    quantile_class = when(col(value_col).isNotNull(), n_breaks_reached + 1)
    return join_null_safe(ranked, breaks, group_cols).select(
        *df.columns, quantile_class.alias(output_col)
    )
