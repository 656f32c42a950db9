"""Exact Voronoi cells for any number of sites, regardless of spatial skew.

Sites are range-partitioned along a Z-order curve into equal-sized blocks, and each cell is clipped against the sites in
its own block. A cell can only be clipped further by a site inside one of its circumcircles (centred on a cell vertex
and passing through the cell's site). If those circles lie within the block's Z-order range, the cell is final.
Adjacency is symmetric, so a final cell's site cannot affect any other cell again: only cells near block boundaries go
on to the next pass, which uses fewer blocks.

For collinear or cocircular sites, the pending set does not shrink this way. Their cells are instead joined to every
block that their circumcircles overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    spark_partition_id,
)

from arealis.functions.crs import get_precision_scale, alias_with_srid
from arealis.functions.geometry import (
    BOX,
    GEOM,
    POINT,
    Box,
    extent,
    point_extent,
    ring_edges,
    z_order_sql,
)
from arealis.kernels.arrays import (
    build_list_array,
    points_from_arrow,
    run_start_mask,
    expand_run_lengths,
    flatten_list_array,
    points_to_arrow,
)
from arealis.kernels.cells import CellVertices, clip, clip_voronoi_cells
from arealis.operators.spatial.box_join import BoxIndex, box_join, build_box_index
from arealis.operators.spatial.layers import StoredPoints, replace_column
from arealis.operators.spatial.pieces import index_fragments
from arealis.runtime import materialise, materialise_with_metrics

MAX_BLOCK_SITES = 40_000
MIN_BLOCK_SITES = 5_000
MIN_TASK_CELLS = 2_000


def index_voronoi_cells(sites: StoredPoints, bounds: Box | None) -> BoxIndex:
    """Build a spatial index of the sites' Voronoi cells for overlays, extending the cells to cover ``bounds``."""
    cells = voronoi_cells(sites, bounds and bounds.widened(bounds.longer_side / 100))
    return index_fragments(
        replace_column(
            cells, "geom", alias_with_srid(ring_edges(), "edges", sites.srid)
        )
    )


def voronoi_cells(sites: StoredPoints, bounds: Box | None) -> DataFrame:
    """Add each distinct site's Voronoi cell, clipped to ``bounds``, as ``geom``. Sites with an empty cell are dropped."""
    columns = sites.rows.columns
    geom_expr = expr("array(array(corners || array(corners[0])))")
    if bounds is None:
        return sites.rows.limit(0).select(
            *columns, alias_with_srid(lit(None).cast(GEOM), "geom", sites.srid)
        )
    pass_results = [
        df.select(*columns, "corners") for df in _compute_cells_in_passes(sites, bounds)
    ]
    return reduce(DataFrame.unionByName, pass_results).select(
        *columns, alias_with_srid(geom_expr, "geom", sites.srid)
    )


def _compute_cells_in_passes(sites: StoredPoints, bounds: Box) -> Iterator[DataFrame]:
    """Yield the cells finalised in each pass. Every cell is initialised to the whole bounding box."""
    tolerance = 1 / get_precision_scale(sites.srid)
    parallelism = sites.rows.sparkSession.sparkContext.defaultParallelism
    corners_sql = ", ".join(
        f"named_struct('x', {x!r}D, 'y', {y!r}D)" for x, y in bounds.corners
    )
    z_sql = z_order_sql("point.x", "point.y", bounds)
    pending = sites.rows.selectExpr(
        "*", f"array({corners_sql}) as corners", f"{z_sql} as z"
    )
    n_pending = sites.count
    n_blocks = max(
        math.ceil(n_pending / MAX_BLOCK_SITES),
        min(n_pending // MIN_BLOCK_SITES, parallelism),
    )
    while n_blocks > 1:
        clipped = _clip_within_blocks(
            pending.repartitionByRange(n_blocks, "z", "point"), tolerance
        )
        clipped, metrics = materialise_with_metrics(
            clipped.withColumns(
                {"final": _is_final(bounds), "block": spark_partition_id()}
            ),
            n_open=count_if(~col("final")),
        )
        yield clipped.where("final")
        if metrics["n_open"] > max(n_pending // 2, MAX_BLOCK_SITES):
            yield _clip_across_blocks(clipped.where("not final"), tolerance)
            return
        pending = clipped.where("not final").select(pending.columns)
        n_pending = metrics["n_open"]
        n_blocks = math.ceil(n_pending / MAX_BLOCK_SITES)

    # At most one block is left. Repartition its cells by site so that task retries partition them deterministically.
    last_block = _clip_within_blocks(pending.repartition(1), tolerance)
    n_tasks = min(n_pending // MIN_TASK_CELLS, parallelism)
    yield last_block.repartition(n_tasks, "point") if n_tasks > 1 else last_block


def _is_final(bounds: Box) -> Column:
    """Check whether a cell's circumcircles lie within both ``bounds`` and its block's Z-order range.

    Cells at the edge of ``bounds`` stay pending: their sites are needed to eliminate the cells of sites outside it.
    """
    return expr(f"""
        reach.x0 > {bounds.x0!r}D and reach.y0 > {bounds.y0!r}D and reach.x1 < {bounds.x1!r}D and reach.y1 < {bounds.y1!r}D
        and {z_order_sql("reach.x0", "reach.y0", bounds)} > first_z and {z_order_sql("reach.x1", "reach.y1", bounds)} < last_z
    """)


def _clip_within_blocks(cells: DataFrame, tolerance: float) -> DataFrame:
    """Clip cells against the sites in their partition.

    Adds ``reach``, the bounding box of each cell's circumcircles, and the partition's Z-order range.
    """

    def clip_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        block = pa.concat_batches(batches)
        sites = points_from_arrow(block["point"])
        z = block["z"].to_numpy()
        corners, _ = clip_voronoi_cells(
            _read_corners(block["corners"]), sites, sites, tolerance
        )
        cell_starts = np.flatnonzero(run_start_mask(corners.cell))
        x = corners.point.real
        y = corners.point.imag
        radius = np.abs(corners.point - sites[corners.cell]) + tolerance
        circle_bounds = [
            np.minimum.reduceat(coords, cell_starts)
            for coords in (x - radius, y - radius)
        ]
        circle_bounds += [
            np.maximum.reduceat(coords, cell_starts)
            for coords in (x + radius, y + radius)
        ]
        block = block.set_column(
            block.schema.get_field_index("corners"),
            "corners",
            _write_corners(corners, len(sites)),
        )
        yield (
            block.take(corners.cell[cell_starts])
            .append_column(
                "reach",
                pa.StructArray.from_arrays(circle_bounds, ["x0", "y0", "x1", "y1"]),
            )
            .append_column("first_z", pa.array(np.full(len(cell_starts), z.min())))
            .append_column("last_z", pa.array(np.full(len(cell_starts), z.max())))
        )

    cells = cells.withColumn("corners", col("corners").cast(f"array<{POINT}>"))
    schema_df = cells.selectExpr(
        "*",
        f"cast(null as {BOX}) as reach",
        "bigint(null) as first_z",
        "bigint(null) as last_z",
    )
    return cells.mapInArrow(clip_block, schema_df.schema.toNullable())


def _clip_across_blocks(cells: DataFrame, tolerance: float) -> DataFrame:
    """Finalise cells by clipping them against sites in every block their circumcircles overlap, grouped by block pair."""

    def find_neighbours(group: pa.Table) -> pa.Table:
        cell_rows, candidate_rows = (
            group.filter(mask)
            for mask in (group["corners"].is_valid(), group["corners"].is_null())
        )
        sites, candidates = (
            points_from_arrow(table["point"].combine_chunks())
            for table in (cell_rows, candidate_rows)
        )
        _, (cell_idx, neighbour_idx) = clip_voronoi_cells(
            _read_corners(cell_rows["corners"].combine_chunks()),
            sites,
            candidates,
            tolerance,
        )
        return pa.table(
            {
                "point": points_to_arrow(sites[cell_idx]),
                "rival": points_to_arrow(candidates[neighbour_idx]),
            }
        )

    @arrow_udf(f"array<{POINT}>")
    def clip_by_neighbours(
        corners: pa.Array, points: pa.Array, neighbour_lists: pa.Array
    ) -> pa.Array:
        neighbour_points, sizes = flatten_list_array(neighbour_lists)
        clipped = clip(
            _read_corners(corners),
            points_from_arrow(points),
            expand_run_lengths(sizes)[0],
            points_from_arrow(neighbour_points),
            tolerance,
        )
        return _write_corners(clipped, len(points))

    site_extents = (
        cells.groupBy(col("block").alias("host"))
        .agg(point_extent().alias("box"))
        .selectExpr("*", "box as held")
    )
    circle_extents = cells.groupBy("block").agg(extent("reach").alias("box"))
    block_pairs = box_join(
        build_box_index(circle_extents), build_box_index(site_extents)
    ).where("block != host")
    overlap_condition = f"""
        exists(corners, c -> hypot(c.x - point.x, c.y - point.y) + {tolerance!r}D
            > hypot(greatest(held.x0 - c.x, c.x - held.x1, 0D), greatest(held.y0 - c.y, c.y - held.y1, 0D)))
    """
    overlapping_cells = materialise(
        cells.join(block_pairs, "block")
        .where(overlap_condition)
        .select("block", "host", "point", "corners")
    )
    candidate_sites = (
        overlapping_cells.select("block", "host")
        .distinct()
        .join(cells.selectExpr("block as host", "point"), "host")
    )
    neighbours = (
        overlapping_cells.unionByName(candidate_sites, allowMissingColumns=True)
        .groupBy("block", "host")
        .applyInArrow(find_neighbours, f"point {POINT}, rival {POINT}")
        .groupBy("point")
        .agg(collect_list("rival").alias("rivals"))
    )
    clipped_corners = clip_by_neighbours.asNondeterministic()(
        "corners", "point", "rivals"
    )
    return (
        cells.join(neighbours, "point", "left")
        .withColumn("corners", clipped_corners)
        .where("size(corners) > 0")
    )


def _read_corners(column: pa.Array) -> CellVertices:
    points, sizes = flatten_list_array(column)
    return CellVertices(
        expand_run_lengths(sizes)[0],
        points_from_arrow(points),
        np.zeros(len(points), bool),
    )


def _write_corners(corners: CellVertices, n_cells: int) -> pa.Array:
    return build_list_array(
        points_to_arrow(corners.point), np.bincount(corners.cell, minlength=n_cells)
    )
