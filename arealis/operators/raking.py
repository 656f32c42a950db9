"""Raking (iterative proportional fitting) for a table with any number of rows and a few columns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from arealis.operators.measures import Measures
from arealis.operators.vectors import double_array
from arealis.runtime import materialise

MAX_PASSES = 1_000
# Newton's method converges quadratically: the remaining error is about the square of the last step.
CONVERGENCE_TOLERANCE = 1e-6


def rake(initial: Measures, row_total: str, column_totals: np.ndarray) -> Measures:
    """Scale positive values by one factor per row and one per column to match both sets of marginal totals.

    Each row factor is determined by the column factors and the row itself, so only the column factors are solved for,
    and each iteration is one scan that shuffles a few partial sums. Newton's method on the log factors converges in a
    few iterations, whereas alternating row and column scaling can take thousands.
    """
    rows = materialise(initial.rows)
    log_factors = np.zeros(len(column_totals))
    width = len(column_totals)
    if not width:
        return initial
    products = expr(
        f"flatten(transform(`values`, a -> transform(`values`, b -> a * b / {row_total})))"
    )
    # The factors are only determined up to a common scale, so hold the largest column's factor fixed.
    is_free = np.arange(width) != column_totals.argmax()
    for _ in range(MAX_PASSES):
        sums = (
            _apply_scaling_factors(rows, row_total, np.exp(log_factors))
            .select(posexplode(products))
            .groupBy("pos")
            .sum("col")
        )
        cross_products = np.reshape(
            [total for _, total in sorted(sums.collect())], (width, width)
        )
        fitted_totals = cross_products.sum(axis=1)
        step = np.linalg.solve(
            (np.diag(fitted_totals) - cross_products)[is_free][:, is_free],
            (column_totals - fitted_totals)[is_free],
        )
        step_size = max(np.ptp([0, *step]), CONVERGENCE_TOLERANCE / 2)
        log_factors[is_free] += (
            step * np.log1p(step_size) / step_size
        )  # damping guarantees progress (Sun and Tran-Dinh 2019)
        if step_size < CONVERGENCE_TOLERANCE:
            return Measures(
                _apply_scaling_factors(rows, row_total, np.exp(log_factors)),
                initial.names,
            )
    raise ArithmeticError(f"the totals are not met after {MAX_PASSES} passes")


def _apply_scaling_factors(
    df: DataFrame, row_total: str, column_factors: np.ndarray
) -> DataFrame:
    return (
        df.withColumn(
            "values",
            expr(
                f"zip_with(`values`, {double_array(column_factors)}, (v, f) -> v * f)"
            ),
        )
        .withColumn(
            "row_factor",
            expr(f"{row_total} / aggregate(`values`, 0D, (sum, v) -> sum + v)"),
        )
        .withColumn("values", expr("transform(`values`, v -> v * row_factor)"))
        .drop("row_factor")
    )
