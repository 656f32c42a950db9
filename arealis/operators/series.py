"""Short time series, such as weekly totals, stored as one array per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from arealis.runtime import evaluate_once


def dense_series(
    totals: DataFrame,
    keys: Sequence[str],
    step_col: str,
    value_col: str,
    length: int,
    output_col: str,
) -> DataFrame:
    """Collect each key's values into an array of size ``length``, filling missing steps with 0.

    Steps are 0-based. Each key must have at most one row per step, which bounds the size of the collected list.
    """
    sparse = totals.groupBy(*keys).agg(
        expr(
            f"map_from_entries(collect_list(struct({step_col}, {value_col}))) as known"
        )
    )
    return sparse.select(
        *keys,
        evaluate_once(
            expr(f"transform(sequence(0, {length - 1}), i -> nvl(known[i], 0))")
        ).alias(output_col),
    )


def total(series: str, term: str = "v") -> str:
    """Return a SQL expression that sums ``term`` over each element ``v`` of ``series``."""
    return f"aggregate({series}, 0D, (so_far, v) -> so_far + {term})"


def is_non_constant(series: str) -> str:
    return f"array_min({series}) < array_max({series})"


def with_unit_vector(df: DataFrame, series: str, output_col: str) -> DataFrame:
    """Add each series mean-centred and L2-normalised, so that dot products are correlations. Drop constant series."""
    with_stats = df.where(is_non_constant(series)).selectExpr(
        "*", f"{total(series)} / size({series}) as series_mean"
    )
    with_stats = with_stats.selectExpr(
        "*", f"sqrt({total(series, 'pow(v - series_mean, 2)')}) as series_norm"
    )
    scale = evaluate_once(struct("series_mean", "series_norm")).alias("scale")
    unit_vector = expr(
        f"transform({series}, v -> (v - scale.series_mean) / scale.series_norm)"
    )
    return with_stats.select(*df.columns, scale).select(
        *df.columns, unit_vector.alias(output_col)
    )
