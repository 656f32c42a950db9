"""Hot spot analysis on a neighbour graph, using the Getis-Ord Gi* statistic (Ord and Getis 1995)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, expr, lit, when

from arealis.operators.measures import Measures

# Critical z-score for a two-tailed test at the 5% significance level.
CRITICAL_SCORE = 1.96


def score_hot_spots(
    measures: Measures,
    neighbour_pairs: DataFrame,
    critical_score: float = CRITICAL_SCORE,
) -> DataFrame:
    """Compute the Gi* z-score for each location and variable, skipping null values and constant variables.

    ``measures`` must have a single key. ``neighbour_pairs`` has two columns of those keys and lists each pair once, in
    either order. A location's neighbourhood is itself plus its neighbours with a value for the variable, all with a
    weight of 1.

    Returns the key, ``name``, the neighbourhood size ``n_near``, its ``score`` (null if the neighbourhood includes all
    locations), and ``spot``: ``hot`` or ``cold`` at or beyond the critical score, otherwise null.
    """
    [key] = measures.keys
    global_stats = measures.cells().groupBy("slot")
    global_stats = global_stats.agg(
        count("value").alias("n"),
        avg("value").alias("mean"),
        expr("if(min(value) < max(value), stddev_samp(value), null) as sd"),
    )

    # Shuffle a location's values as one array per link, and explode them only in the task that aggregates them.
    links = neighbour_pairs.toDF("one", "other").selectExpr(
        f"stack(2, one, other, other, one) as (centre, `{key}`)"
    )
    neighbour_values = measures.rows.join(links, key).selectExpr(
        "centre", "`values`", "false as is_own"
    )
    local_values = neighbour_values.union(
        measures.rows.select(key, "values", lit(True))
    ).hint("rebalance", "centre")
    local_sums = (
        Measures(local_values, measures.names)
        .cells()
        .dropna(subset="value")
        .groupBy("centre", "slot")
    )
    local_sums = local_sums.agg(
        count("*").alias("n_near"),
        F.sum("value").alias("total"),
        bool_or("is_own").alias("scored"),
    )

    z_score = (
        "try_divide((total - n_near * mean) / sd, sqrt(n_near * ((n - n_near) / n)))"
    )
    scored = (
        local_sums.where("scored")
        .join(global_stats.where("sd > 0"), "slot")
        .withColumn("score", expr(z_score))
    )
    spot_type = when(col("score") >= critical_score, "hot").when(
        col("score") <= -critical_score, "cold"
    )
    return scored.select(
        col("centre").alias(key),
        measures.name_of("slot"),
        "n_near",
        "score",
        spot_type.alias("spot"),
    )
