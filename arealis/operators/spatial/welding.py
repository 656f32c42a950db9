"""Reassemble the fragments of a shape into valid polygons.

A shape with up to ``MAX_WELD_EDGES`` edges is merged in a single task. A larger one, such as a mainland, takes a
distributed path with the same result: a sweep along each cut line cancels shared edges, the remaining edges are linked
into strands (polylines) per block, pointer jumping orders the strands into rings, and a join assigns each hole to its
shell. The shape's vertices are only gathered in one task to build the output row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    flatten,
    lead,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from arealis.functions.crs import get_precision_scale, get_srid, alias_with_srid
from arealis.functions.geometry import edge_crosses_ray, ring_edges
from arealis.operators.joins import join_null_safe, split_hot_keys
from arealis.operators.list_ranking import rank_lists
from arealis.operators.spatial import udfs
from arealis.operators.spatial.lines import (
    concat_strands,
    build_strands,
    normalise_ring_start,
)
from arealis.runtime import (
    materialise,
    materialise_with_count,
    materialise_with_metrics,
)

MAX_WELD_EDGES = 500_000
# Strip width as a multiple of the shape's mean edge width, chosen so that few edges are duplicated across strips.
STRIP_EDGE_WIDTHS = 4


def weld_in_one_task(fragments: DataFrame, *keys: str) -> DataFrame:
    """Merge each key's ``edges`` into a ``geom``, dropping empty results. Use only for groups known to be small."""
    return merge_fragments_keep_empty(fragments, *keys).where("size(geom) > 0")


def merge_fragments_keep_empty(fragments: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`weld_in_one_task`, but keep keys whose ``geom`` is empty. Null ``edges`` are ignored."""
    srid = get_srid(fragments, "edges")
    grouped = fragments.groupBy(*keys).agg(
        flatten(collect_list("edges")).alias("edges")
    )
    return grouped.select(
        *keys, alias_with_srid(udfs.stitch_fragments("edges", srid), "geom", srid)
    )


def weld_any_size(fragments: DataFrame, *keys: str) -> DataFrame:
    """Return the same rows as :func:`weld_in_one_task`, for groups of any size.

    Materialises the fragments and counts their edges, then distributes oversized groups across tasks.
    """
    edge_count = F.sum(size("edges"))
    group_keys = keys or ("only_key",)
    fragments = fragments.select(*(keys or [lit(0).alias("only_key")]), "edges")
    fragments, metrics = materialise_with_metrics(fragments, load=edge_count)
    if (metrics["load"] or 0) > MAX_WELD_EDGES:
        large_keys = (
            fragments.groupBy(*group_keys)
            .agg(edge_count.alias("n_edges"))
            .where(col("n_edges") > MAX_WELD_EDGES)
        )
        large_keys, n_large = materialise_with_count(
            large_keys.select(
                *group_keys, monotonically_increasing_id().alias("shape_no")
            )
        )
        if n_large:
            large_shapes = _weld_across_tasks(
                join_null_safe(fragments, large_keys, group_keys).select(
                    "shape_no", "edges"
                )
            )
            small_shapes = weld_in_one_task(
                join_null_safe(fragments, large_keys, group_keys, "left_anti"), *keys
            )
            return small_shapes.union(
                large_keys.join(large_shapes, "shape_no").select(*keys, "geom")
            )
    return weld_in_one_task(fragments, *keys)


def _weld_across_tasks(fragments: DataFrame) -> DataFrame:
    """Merge fragments across tasks, in integer precision-grid units so that point equality and areas are exact."""
    srid = get_srid(fragments, "edges")
    scale = f"{get_precision_scale(srid)!r}D"
    edges = fragments.selectExpr("shape_no", "inline(edges)")
    edges = edges.selectExpr(
        "shape_no",
        *(f"rint({name} * {scale}) as {name}" for name in ("x0", "y0", "x1", "y1")),
    )
    edges = _remove_seams(materialise(_remove_seams(edges, "x", "y")), "y", "x")

    strands = build_strands(
        edges.withColumnRenamed("shape_no", "kind")
    ).withColumnRenamed("kind", "shape_no")
    strands = materialise(
        _assign_rings(
            strands.withColumn("line", expr("if(forwards, line, reverse(line))"))
        )
    )
    valid_strands = join_null_safe(strands, _assign_ring_shells(strands), ["ring"])
    unscaled_line = expr(
        f"transform(line, v -> named_struct('x', v.x / {scale}, 'y', v.y / {scale}))"
    )

    rings = (
        valid_strands.withColumn("line", unscaled_line)
        .groupBy("shape_no", "shell", "ring")
        .agg(concat_strands().alias("line"))
    )
    ring = struct(
        col("ring") != col("shell"), normalise_ring_start("line").alias("line")
    )
    polygons = rings.groupBy("shape_no", "shell").agg(
        sort_array(collect_list(ring))["line"].alias("polygon")
    )
    return polygons.groupBy("shape_no").agg(
        alias_with_srid(sort_array(collect_list("polygon")), "geom", srid)
    )


def _remove_seams(edges: DataFrame, fixed_axis: str, sweep_axis: str) -> DataFrame:
    """Cancel overlapping edges with opposite directions by sweeping along each line of constant ``fixed_axis``."""
    is_axis_aligned = f"{fixed_axis}0 = {fixed_axis}1"
    starts = edges.selectExpr(
        "shape_no",
        f"{fixed_axis}0 as line",
        f"{sweep_axis}0 as low",
        f"int({is_axis_aligned}) as change",
    )
    ends = edges.where(is_axis_aligned).selectExpr(
        "shape_no", f"{fixed_axis}1 as line", f"{sweep_axis}1 as low", "-1 as change"
    )
    events = starts.join(
        ends.select("shape_no", "line").distinct(), ["shape_no", "line"], "left_semi"
    ).union(ends)

    sweep_window = Window.partitionBy("shape_no", "line").orderBy("low")
    net_direction = F.sum("change").over(
        sweep_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    intervals = events.withColumns(
        {"high": lead("low").over(sweep_window), "flow": net_direction}
    )
    remaining = intervals.where("flow != 0 and low < high").selectExpr(
        "shape_no",
        f"line as {fixed_axis}0",
        f"line as {fixed_axis}1",
        f"if(flow > 0, low, high) as {sweep_axis}0",
        f"if(flow > 0, high, low) as {sweep_axis}1",
    )
    return edges.where(f"not {is_axis_aligned}").unionByName(remaining)


def _assign_rings(strands: DataFrame) -> DataFrame:
    """Assign each strand to a simple ``ring``, identified by one of its strands, and count the ``steps`` forward to it.

    The first traversal follows the interior side, which separates polygons that touch at a point. The second follows
    the exterior side within each resulting cycle, which separates a shell from the holes that touch it.
    """
    endpoints = strands.where("not is_ring").selectExpr(
        "shape_no",
        "strand as node",
        "not (open0 and open1) as meets_junction",
        "stack(2, line[0], line[1], true, element_at(line, -1), element_at(line, -2), false) as (point, near, leaves)",
    )
    endpoints, metrics = materialise_with_metrics(
        endpoints, has_junctions=bool_or("meets_junction")
    )

    # Adding zero normalises -0.0 to 0.0, so that due west has a single bearing.
    bearing = expr("atan2(near.y - point.y + 0D, near.x - point.x)")
    ranked = rank_lists(_find_successors(endpoints, "shape_no", bearing.desc()))
    if metrics["has_junctions"]:
        ranked = rank_lists(
            _find_successors(endpoints.join(ranked, "node"), "goal", bearing.asc())
        )
    ranked_strands = strands.join(
        ranked.withColumnRenamed("node", "strand"), "strand", "left"
    )
    return ranked_strands.selectExpr(
        "shape_no",
        "coalesce(goal, strand) as ring",
        "coalesce(steps, 0) as steps",
        "line",
    )


def _find_successors(
    endpoints: DataFrame, within: str, angular_order: Column
) -> DataFrame:
    """Find each strand's successor: the next strand in angular order around its end point."""
    point_window = Window.partitionBy(within, "point").orderBy(angular_order)
    successor = coalesce(
        lead("node").over(point_window), first("node").over(point_window)
    )
    return (
        endpoints.withColumn("successor", successor)
        .where("not leaves")
        .select("node", "successor")
    )


def _assign_ring_shells(strands: DataFrame) -> DataFrame:
    """Map each ``ring`` to its ``shell``: itself if anticlockwise, otherwise the smallest enclosing anticlockwise ring.

    Sliver rings too thin for the precision grid to resolve are dropped, along with their holes.
    """
    edges = strands.select(
        "shape_no", "ring", explode(ring_edges("array(array(line))")).alias("e")
    )
    shoelace_term = "cast(bigint(e.x0 + e.x1) as decimal(18)) * cast(bigint(e.y1 - e.y0) as decimal(18))"
    rings = edges.groupBy("shape_no", "ring").agg(
        expr(f"double(sum({shoelace_term})) / 2 as area"),
        expr("sum(hypot(e.x1 - e.x0, e.y1 - e.y0)) as perimeter"),
        expr("sum(abs(e.x1 - e.x0)) as widths"),
        expr("count(*) as n_edges"),
        expr("min(e) as leader"),
    )
    rings, metrics = materialise_with_metrics(
        rings, n_holes=expr("count_if(-area > perimeter)")
    )
    shells = rings.where("area > perimeter").selectExpr("ring", "ring as shell")
    return (
        shells.union(_find_hole_shells(rings, edges)) if metrics["n_holes"] else shells
    )


def _find_hole_shells(rings: DataFrame, edges: DataFrame) -> DataFrame:
    """Find each hole's shell by ray casting.

    Each ray is joined to the edges in its vertical strip. An odd crossing count means that the ring encloses the hole.
    """
    strip_width = expr(
        f"ceil({STRIP_EDGE_WIDTHS} * sum(widths) / sum(n_edges)) as width"
    )
    rings = join_null_safe(
        rings, materialise(rings.groupBy("shape_no").agg(strip_width)), ["shape_no"]
    )
    shells = rings.where("area > 0").selectExpr(
        "ring", "width", "area", "area > perimeter as is_solid"
    )

    midpoint_exprs = [
        f"(leader.{axis}0 + leader.{axis}1) / 2 as {axis}" for axis in "xy"
    ]
    rays = rings.where("-area > perimeter").selectExpr(
        "shape_no", "ring as hole", "width", *midpoint_exprs
    )
    rays = rays.selectExpr(
        "shape_no", "floor(x / width) as strip", "hole", "x", "y", "hole as lot"
    )
    shell_edges = join_null_safe(
        edges.where("e.x0 != e.x1"), shells, ["ring"]
    ).selectExpr(
        "shape_no",
        "explode(sequence(floor(e.x0 / width), floor(e.x1 / width))) as strip",
        "struct(area, ring, is_solid) as shell",
        "e",
        "xxhash64(e) as lot",
    )
    shell_edges = materialise(
        shell_edges.join(
            rays.select("shape_no", "strip").distinct(),
            ["shape_no", "strip"],
            "left_semi",
        )
    )

    rays, shell_edges, join_keys = split_hot_keys(
        rays, shell_edges, ["shape_no", "strip"], "lot"
    )
    crossings = (
        rays.join(shell_edges, join_keys)
        .where(edge_crosses_ray("x", "y"))
        .groupBy("hole", "shell")
        .count()
    )
    innermost = (
        crossings.where("count % 2 = 1")
        .groupBy("hole")
        .agg(F.min("shell").alias("shell"))
    )
    return innermost.where("shell.is_solid").select("hole", "shell.ring")
