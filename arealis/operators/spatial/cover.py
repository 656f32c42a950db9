"""Coverage depth of a layer (the number of features covering each location), used to find gaps and overlaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from arealis.functions.crs import get_boundary_tolerance, get_srid, with_srid
from arealis.kernels.outline import min_coverage_rule
from arealis.operators.joins import join_null_safe
from arealis.operators.spatial.box_join import BoxIndex
from arealis.operators.spatial.dissolve import group_by_tile
from arealis.operators.spatial.overlay import intersect, total_areas
from arealis.operators.spatial.pieces import tiles_to_fragments, index_fragments


def index_cover(layer: DataFrame, max_depth: int = 1) -> BoxIndex:
    """Index the area covered by at least ``depth`` features, for each ``depth`` from 1, as non-overlapping fragments.

    No pairwise join is needed. The layer is split into tiles with a bounded edge count, and within a tile the depth is
    the combined winding number of all outlines. Duplicate geometries count as separate features.
    """
    srid = get_srid(layer)
    tiles = with_srid(
        group_by_tile(layer, (), max_depth)[0].select("edges"), srid, "edges"
    )
    fragments_by_depth = [
        tiles_to_fragments(tiles, min_coverage_rule(depth)).withColumn(
            "depth", lit(depth)
        )
        for depth in range(1, max_depth + 1)
    ]
    return index_fragments(
        reduce(DataFrame.union, fragments_by_depth), get_boundary_tolerance(srid)
    )


def coverage_shares(target_index: BoxIndex, cover_index: BoxIndex) -> DataFrame:
    """Return the ``share`` of each geometry's geodesic area covered at each ``depth``, omitting zero shares."""
    target_areas = total_areas(
        target_index.rows, *target_index.attributes
    ).withColumnRenamed("area_m2", "own_m2")
    covered_areas = total_areas(
        intersect(target_index, cover_index), *target_index.attributes, "depth"
    )
    share = expr("least(1D, area_m2 / own_m2) as share")
    return join_null_safe(covered_areas, target_areas, target_index.attributes).select(
        *target_index.attributes, "depth", share
    )
