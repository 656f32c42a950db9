"""Distance-based joins: nearest neighbour and within radius."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from arealis.functions.crs import (
    WGS84_SRID,
    get_boundary_tolerance,
    require_same_srid,
    get_srid,
)
from arealis.functions.geometry import bounds
from arealis.operators.joins import split_hot_keys
from arealis.operators.spatial.box_join import build_box_index, probe_index
from arealis.operators.spatial.layers import StoredPoints
from arealis.operators.spatial.voronoi import voronoi_cells

EARTH_RADIUS_M = 6371008.8


def join_nearest(points: StoredPoints, sites: StoredPoints) -> DataFrame:
    """Join each distinct row of ``points`` to the attributes of the nearest of the distinct ``sites``, if any exist.

    Distance is Euclidean in the layer's coordinates and unbounded. Ties are broken by the lowest attribute values. Each
    point is compared only with the few sites whose Voronoi cell's bounding box contains it.
    """
    margin = get_boundary_tolerance(require_same_srid(points.srid, sites.srid))
    attributes = [name for name in sites.rows.columns if name != "point"]
    if not sites.count:
        return points.rows.unionByName(sites.rows, allowMissingColumns=True)
    cells = voronoi_cells(
        sites, points.extent and points.extent.widened(1000 * margin)
    ).select(
        *attributes,
        col("point").alias("site_point"),
        bounds("geom[0][0].x", "geom[0][0].y", margin).alias("box"),
    )
    candidates = probe_index(points.rows, build_box_index(cells))
    squared_distance = expr(
        "pow(point.x - site_point.x, 2) + pow(point.y - site_point.y, 2)"
    )
    nearest = candidates.groupBy(*points.rows.columns).agg(
        F.min(struct(squared_distance, *attributes)).alias("best")
    )
    return nearest.select(
        *points.rows.columns, *(f"best.{name}" for name in attributes)
    )


def join_within_radius(
    points: DataFrame, centres: DataFrame, radius_m: float
) -> DataFrame:
    """Join the attributes of each point to those of every centre within a great-circle distance of ``radius_m``.

    Positions are converted to 3D unit vectors and joined on voxels as wide as the radius, so the poles and the
    antimeridian need no special handling. Both layers are read twice.
    """
    require_same_srid(
        require_same_srid(get_srid(points, "point"), get_srid(centres, "point")),
        WGS84_SRID,
    )
    attributes = [name for name in points.columns + centres.columns if name != "point"]
    chord = 2 * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2)
    points, centres = _explode_to_voxels(points, "p", chord, [0]), _explode_to_voxels(
        centres, "c", chord, [-1, 0, 1]
    )
    points, centres, join_keys = split_hot_keys(
        points, centres, ["cube_x", "cube_y", "cube_z"], "point"
    )
    within_radius = (
        f"pow(p_x - c_x, 2) + pow(p_y - c_y, 2) + pow(p_z - c_z, 2) <= {chord**2!r}D"
    )
    return points.join(centres, join_keys).where(within_radius).select(*attributes)


def _explode_to_voxels(
    layer: DataFrame, prefix: str, width: float, offsets: list[int]
) -> DataFrame:
    """Add each point's unit vector and explode the row to the voxels at the given offsets from its own voxel."""
    offset_structs = ", ".join(
        f"struct{offset}" for offset in product(offsets, repeat=3)
    )
    vectors = layer.where("point is not null").selectExpr(
        "*",
        f"cos(radians(point.y)) * cos(radians(point.x)) as {prefix}_x",
        f"cos(radians(point.y)) * sin(radians(point.x)) as {prefix}_y",
        f"sin(radians(point.y)) as {prefix}_z",
        f"inline(array({offset_structs})) as (step_x, step_y, step_z)",
    )
    voxel_exprs = [
        f"floor({prefix}_{axis} / {width!r}D) + step_{axis} as cube_{axis}"
        for axis in "xyz"
    ]
    return vectors.selectExpr("* except (step_x, step_y, step_z)", *voxel_exprs)
