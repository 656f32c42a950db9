"""Distributed list ranking by pointer jumping (Wyllie 1979)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, lit

from arealis.runtime import materialise_with_count, materialise_with_metrics


def rank_lists(links: DataFrame) -> DataFrame:
    """Return each ``node`` with the terminal node of its list as ``goal`` and the number of ``steps`` forward to it.

    ``links`` has one row per node with its ``successor``, which is null at the tail and otherwise unique. The terminal
    node is the tail or, for a cycle, the minimum node. Each iteration doubles the jump distance, so a million nodes
    take about twenty iterations. At most one node points to any other, so the join key is never skewed.
    """
    state, n_updated = materialise_with_count(
        links.selectExpr("node", "successor", "node as goal", "0L as steps")
    )
    stride = 1
    while n_updated:
        joined = state.join(
            state.toDF("successor", "beyond", "far_goal", "far_steps"), "successor"
        )
        advanced = joined.withColumn(
            "moved", expr("beyond is null or far_goal < goal")
        ).selectExpr(
            "node",
            "beyond as successor",
            "if(moved, far_goal, goal) as goal",
            f"if(moved, far_steps + {stride}, steps) as steps",
            "moved",
        )
        finished = state.where("successor is null").withColumn("moved", lit(False))
        state, metrics = materialise_with_metrics(
            advanced.union(finished), n=count_if("moved"), open=count("successor")
        )
        state = state.drop("moved")
        n_updated = min(metrics["n"], metrics["open"])
        stride = 2 * stride
    return state.drop("successor")
