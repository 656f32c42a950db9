"""Distributed geometry unions. Large groups are partitioned into tiles, so no task handles more than one tile's edges."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
)

from arealis.functions import geometry
from arealis.functions.crs import (
    get_boundary_tolerance,
    get_precision_scale,
    get_srid,
    alias_with_srid,
    with_srid,
)
from arealis.kernels.outline import covered_once
from arealis.operators.components import connected_components
from arealis.operators.joins import join_null_safe
from arealis.operators.spatial import udfs
from arealis.operators.spatial.box_join import BoxIndex, probe_index
from arealis.operators.spatial.layers import (
    large_feature_outlines,
    small_feature_outlines,
    replace_column,
)
from arealis.operators.spatial.overlay import merge_fragments
from arealis.operators.spatial.pieces import (
    tiles_to_fragments,
    index_fragments,
    index_rings,
)
from arealis.operators.spatial.welding import weld_any_size
from arealis.runtime import (
    materialise,
    materialise_with_count,
    materialise_with_metrics,
)

MAX_TILE_EDGES = 50_000

_MAX_HALVINGS_PER_PASS = 10
_MIN_TILE_STEPS = 1 << 12


def dissolve(layer: DataFrame, *keys: str) -> DataFrame:
    """Union each key's geometries into one valid ``geom`` with its ``area_m2``. Keys with no area are omitted."""
    srid = get_srid(layer)
    tiles, was_split = group_by_tile(layer, keys)
    merged = replace_column(
        tiles,
        "edges",
        alias_with_srid(
            udfs.combine_outlines("edges", covered_once, srid), "edges", srid
        ),
    )
    return merge_fragments(merged, *keys, any_size=was_split)


def index_union(layer: DataFrame) -> BoxIndex:
    """Index the union of a layer as non-overlapping fragments, for use as a mask."""
    tiles, _ = group_by_tile(layer, ())
    fragments = tiles_to_fragments(
        with_srid(tiles.select("edges"), get_srid(layer), "edges"), covered_once
    )
    return index_fragments(fragments, get_boundary_tolerance(get_srid(layer)))


def dissolve_to_polygons(layer: DataFrame, tolerance: float) -> DataFrame:
    """Return the simplified union of a layer, with one row per polygon in ``geom``.

    Each tile is unioned independently, and only parts that connect across tile borders are grouped together. Polygons
    are simplified afterwards, so tiling leaves no artefacts.
    """
    srid = get_srid(layer)
    tiles, was_split = group_by_tile(layer, ())
    tile_union = udfs.union_outlines("edges", srid)
    if not was_split:
        return _explode_polygons(
            tiles.select(
                udfs.simplify_shape(tile_union, tolerance, srid).alias("geom")
            ),
            srid,
        )
    parts = _materialise_with_node_ids(
        _explode_polygons(tiles.select("tile", tile_union.alias("geom")), srid)
    )
    parts = parts.select(
        "node", "tile", alias_with_srid(geometry.ring_edges(), "edges", srid)
    )
    labelled = parts.join(
        connected_components(_link_across_tile_borders(parts)), "node", "left"
    )
    merged = weld_any_size(
        labelled.withColumn("component", coalesce("component", "node")), "component"
    )
    return _simplify_preserving_topology(
        _materialise_with_node_ids(_explode_polygons(merged.select("geom"), srid)),
        tolerance,
    )


def _simplify_preserving_topology(polygons: DataFrame, tolerance: float) -> DataFrame:
    """Simplify each polygon independently without introducing intersections between polygons.

    A polygon is simplified again whenever its neighbours retain new vertices near it, until no new ones are found.
    """
    srid = get_srid(polygons)
    simplified = first_pass = materialise(
        polygons.select(
            "node",
            alias_with_srid(udfs.simplify_shape("geom", tolerance, srid), "geom", srid),
        )
    )
    # Any simplification of a polygon keeps its boundary within this distance of the first-pass result.
    boundary_index = index_rings(first_pass, 3 * tolerance)
    obstacles = None
    n_obstacles = 0
    while True:
        vertices = simplified.selectExpr(
            "node as other", "explode(flatten(flatten(geom))) as point"
        )
        nearby_vertices = (
            probe_index(vertices, boundary_index)
            .where("node != other")
            .select("node", "point")
        )
        obstacles, n_found = materialise_with_count(
            (
                nearby_vertices.union(obstacles) if n_obstacles else nearby_vertices
            ).distinct()
        )
        if n_found == n_obstacles:
            return simplified.select("geom")
        constrained = polygons.join(
            obstacles.groupBy("node").agg(collect_list("point").alias("obstacles")),
            "node",
        )
        resimplified = constrained.select(
            "node",
            udfs.simplify_shape("geom", tolerance, srid, "obstacles").alias("geom"),
        )
        simplified = materialise(
            first_pass.join(obstacles, "node", "left_anti").union(resimplified)
        )
        n_obstacles = n_found


def group_by_tile(
    layer: DataFrame, keys: tuple[str, ...], max_depth: int = 1
) -> tuple[DataFrame, bool]:
    """Return one row of concatenated outlines per key and ``tile``, and whether any key had to be split into tiles.

    An oversized tile is hash-partitioned into shards. Each shard is merged, which removes duplicates and interior
    boundaries, and then split into smaller tiles. This repeats until no tile is oversized. Merging preserves coverage
    depth up to ``max_depth``.
    """
    srid = get_srid(layer)
    group_cols = [*keys, "tile"]
    edges_agg = flatten(
        collect_set("edges") if max_depth == 1 else collect_list("edges")
    ).alias("edges")
    layer = layer.select(*keys, lit(None).cast(geometry.BOX).alias("tile"), "geom")
    pending = small_feature_outlines(layer)
    was_split = False
    completed = pending.limit(0)
    while True:
        pending, metrics = materialise_with_metrics(
            pending.where("edges is null or size(edges) > 0").withColumns(
                {
                    "n_edges": size("edges"),
                    "box": geometry.bounds("edges.x0", "edges.y0"),
                }
            ),
            load=F.sum("n_edges"),
            n_large=count_if(isnull("edges")),
        )
        if metrics["n_large"]:
            pending = (
                pending.dropna(subset="edges")
                .select(*group_cols, "edges")
                .unionByName(large_feature_outlines(layer))
            )
            continue
        if (metrics["load"] or 0) > MAX_TILE_EDGES:
            oversized, metrics = materialise_with_metrics(
                _find_oversized_tiles(pending, group_cols, srid), load=F.max("load")
            )
        if (metrics["load"] or 0) <= MAX_TILE_EDGES:
            return (
                completed.unionByName(pending.select(*group_cols, "edges"))
                .groupBy(*group_cols)
                .agg(edges_agg),
                was_split,
            )

        completed = completed.unionByName(
            join_null_safe(pending, oversized, group_cols, "left_anti").select(
                *group_cols, "edges"
            )
        )
        shard_id = pmod(xxhash64("edges"), ceil(col("load") / MAX_TILE_EDGES))
        shards = (
            join_null_safe(pending, oversized, group_cols)
            .groupBy(*keys, "extent", shard_id)
            .agg(edges_agg)
        )
        n_halvings = min(
            math.ceil(math.log2(metrics["load"] / MAX_TILE_EDGES)) + 2,
            _MAX_HALVINGS_PER_PASS,
        )
        subtiles = shards.select(
            *keys,
            udfs.tile_outlines("edges", "extent", n_halvings, srid, max_depth).alias(
                "parts"
            ),
        )
        pending = subtiles.select(*keys, inline("parts"))
        was_split = True


def _find_oversized_tiles(
    fragments: DataFrame, group_cols: list[str], srid: int
) -> DataFrame:
    tiles = fragments.groupBy(*group_cols).agg(
        F.sum("n_edges").alias("load"), geometry.extent().alias("extent")
    )
    size_in_grid_steps = expr(
        "greatest(extent.x1 - extent.x0, extent.y1 - extent.y0)"
    ) * get_precision_scale(srid)
    return tiles.where(
        (col("load") > MAX_TILE_EDGES) & (size_in_grid_steps > _MIN_TILE_STEPS)
    )


def _link_across_tile_borders(parts: DataFrame) -> DataFrame:
    """Link parts that share a segment of a tile border, using one sweep along each border line."""
    on_border = "(x0 = x1 and x0 in (tile.x0, tile.x1)) or (y0 = y1 and y0 in (tile.y0, tile.y1))"
    border_segments = parts.select("node", "tile", inline("edges")).where(on_border)
    border_segments = border_segments.selectExpr(
        "node",
        "x0 = x1 as vertical",
        "if(x0 = x1, x0, y0) as line",
        "if(x0 = x1, least(y0, y1), least(x0, x1)) as low",
        "if(x0 = x1, greatest(y0, y1), greatest(x0, x1)) as high",
    )
    preceding_window = (
        Window.partitionBy("vertical", "line")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_running_max = border_segments.withColumn(
        "farthest", F.max(struct("high", "node")).over(preceding_window)
    )
    return with_running_max.where("farthest.high > low").select(
        "node", col("farthest.node").alias("other")
    )


def _explode_polygons(geometries: DataFrame, srid: int) -> DataFrame:
    polygons = replace_column(geometries, "geom", explode("geom").alias("geom"))
    return with_srid(polygons.withColumn("geom", array("geom")), srid)


def _materialise_with_node_ids(rows: DataFrame) -> DataFrame:
    return materialise(rows.withColumn("node", monotonically_increasing_id()))
