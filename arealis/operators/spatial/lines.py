"""Merge individual segments into continuous lines, with bounded task size regardless of line length.

Segments are range-partitioned along a Z-order curve, and each partition links its segments into *strands*. Most strands
are complete lines. The few that continue into another partition are ordered by list ranking, which shuffles only their
IDs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    struct,
    when,
)

from arealis.functions.geometry import POINT, Box, z_order_sql
from arealis.kernels.arrays import (
    build_list_array,
    rank_linked_lists,
    run_start_mask,
    points_to_arrow,
)
from arealis.operators.list_ranking import rank_lists
from arealis.runtime import materialise, materialise_with_metrics

MAX_BLOCK_SEGMENTS = 200_000


def link_segments(segments: DataFrame) -> DataFrame:
    """Merge distinct segments ``(kind, x0, y0, x1, y1)`` into maximal chains, as ``kind`` and a ``line`` of points.

    Two segments of the same kind are linked, regardless of direction, at an endpoint shared with no other segment of
    that kind. Each line is oriented in the direction that sorts first, and a ring without a junction starts at its
    minimum point, so the result does not depend on partitioning.
    """
    strands = build_strands(segments)
    complete_lines = strands.where("not open0 and not open1").select(
        "kind", "line", "is_ring"
    )
    lines = complete_lines.unionByName(_join_strands(strands.where("open0 or open1")))
    normalised = lines.withColumn(
        "line",
        when(col("is_ring"), normalise_ring_start("line")).otherwise(col("line")),
    )
    return normalised.selectExpr("kind", "least(line, reverse(line)) as line")


def build_strands(segments: DataFrame) -> DataFrame:
    """Link the segments within each partition, returning one row per ``strand`` ID with its ``kind`` and ``line``.

    ``is_ring`` is true if the strand closes without passing a junction. ``open0`` and ``open1`` flag the endpoints that
    continue in another partition, and ``forwards`` is true if the strand follows the direction of its first segment.
    """
    extent = struct(F.min("x0"), F.min("y0"), F.max("x0"), F.max("y0"))
    segments, metrics = materialise_with_metrics(segments, n=count("*"), extent=extent)
    bbox = Box(*(bound or 0.0 for bound in metrics["extent"])).widened(1)
    n_partitions = max(
        math.ceil(metrics["n"] / MAX_BLOCK_SEGMENTS),
        segments.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = _mark_terminal_ends(segments).repartitionByRange(
        n_partitions, expr(z_order_sql("x0", "y0", bbox)), "x1", "y1"
    )

    flags_schema = "is_ring boolean, open0 boolean, open1 boolean, forwards boolean"
    strands = partitioned.mapInArrow(
        _link_block_segments,
        f"kind {dict(segments.dtypes)['kind']}, line array<{POINT}>, {flags_schema}",
    )
    return materialise(strands.withColumn("strand", monotonically_increasing_id()))


def concat_strands(steps_col: str = "steps") -> Column:
    """Aggregate each strand's ``line`` into one line, ordered by its number of steps to the last strand, descending."""
    part = f"struct(-{steps_col}, if({steps_col} = 0, line, slice(line, 1, size(line) - 1)) as points)"
    return expr(f"flatten(sort_array(collect_list({part})).points)")


def normalise_ring_start(ring: str) -> Column:
    """Rotate a closed line to start and end at its minimum point, ordered by x and then y."""
    min_position = f"int(array_position({ring}, array_min({ring})))"
    return expr(
        f"slice({ring}, {min_position}, size({ring})) || slice({ring}, 2, {min_position} - 1)"
    )


def _mark_terminal_ends(segments: DataFrame) -> DataFrame:
    """Flag the endpoints where a line terminates: dead ends and junctions, i.e. nodes whose degree is not 2."""
    endpoints = segments.selectExpr("kind", "stack(2, x0, y0, x1, y1) as (x, y)")
    terminals = materialise(
        endpoints.groupBy("kind", "x", "y").count().where("count != 2")
    )
    for end in "01":
        terminal_flags = terminals.selectExpr(
            "kind", f"x as x{end}", f"y as y{end}", f"true as stop{end}"
        )
        segments = segments.join(terminal_flags, ["kind", f"x{end}", f"y{end}"], "left")
    return segments.fillna(False, ["stop0", "stop1"])


def _link_block_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link one partition's segments into strands.

    Endpoints ``2i`` and ``2i + 1`` belong to segment ``i``. Each also identifies the half-edge that starts there.
    """
    if not (batches := list(batches)):
        return
    segments = pa.concat_batches(batches)
    x, y, is_terminal = (
        np.column_stack([segments[f"{name}0"], segments[f"{name}1"]]).ravel()
        for name in ("x", "y", "stop")
    )
    kind = np.repeat(segments["kind"].dictionary_encode().indices.to_numpy(), 2)
    order = np.lexsort((y, x, kind))
    match_idx = np.flatnonzero(
        ~run_start_mask(kind[order], x[order], y[order]) & ~is_terminal[order]
    )
    end_a = order[match_idx - 1]
    end_b = order[match_idx]
    successor = np.arange(len(x))
    successor[end_a ^ 1], successor[end_b ^ 1] = end_b, end_a

    # A strand can be traversed in two directions; keep the one whose list tail has the lower index.
    tail, steps = rank_linked_lists(successor)
    half_edges = np.flatnonzero(tail < tail[np.arange(len(x)) ^ 1])
    half_edges = half_edges[np.lexsort((-steps[half_edges], tail[half_edges]))]
    first = np.flatnonzero(run_start_mask(tail[half_edges]))
    last = np.flatnonzero(steps[half_edges] == 0)
    vertex_idx = np.insert(half_edges, last + 1, half_edges[last] ^ 1)
    is_ring = successor[half_edges[last]] != half_edges[last]
    yield pa.record_batch(
        {
            "kind": segments["kind"].take(half_edges[first] // 2),
            "line": build_list_array(
                points_to_arrow(x[vertex_idx] + 1j * y[vertex_idx]), last - first + 2
            ),
            "is_ring": is_ring,
            "open0": ~is_ring & ~is_terminal[half_edges[first]],
            "open1": ~is_ring & ~is_terminal[half_edges[last] ^ 1],
            "forwards": half_edges[first] % 2 == 0,
        }
    )


def _join_strands(strands: DataFrame) -> DataFrame:
    """Link strands across partitions, using the same algorithm that links segments within a partition."""
    endpoints_sql = "stack(2, 2 * strand, open0, line[0], 2 * strand + 1, open1, element_at(line, -1)) as (way, is_open, point)"
    endpoints = strands.selectExpr("kind", endpoints_sql)
    endpoint_pairs = (
        endpoints.where("is_open")
        .groupBy("kind", "point")
        .agg(F.min("way").alias("one"), F.max("way").alias("other"))
    )
    links = endpoint_pairs.selectExpr(
        "stack(2, one ^ 1, other, other ^ 1, one) as (node, successor)"
    )
    ranked = rank_lists(
        links.union(endpoints.where("not is_open").selectExpr("way ^ 1", "null"))
    )

    directions = ranked.groupBy(expr("node div 2 as strand")).agg(
        F.min(struct("goal", "steps", "node")).alias("way")
    )
    oriented = strands.join(directions, "strand").withColumn(
        "line", expr("if(way.node % 2 = 0, line, reverse(line))")
    )
    is_ring = expr("bool_and(open0 and open1) as is_ring")
    return (
        oriented.groupBy("kind", "way.goal")
        .agg(concat_strands("way.steps").alias("line"), is_ring)
        .drop("goal")
    )
