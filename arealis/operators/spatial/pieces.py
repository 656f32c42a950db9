"""Subdivide geometries into pieces of a few dozen edges, the unit of work for spatial joins.

A geometry with a million vertices, such as a mainland, becomes many small rows. Joins never replicate the full
geometry, and its processing is distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from arealis.functions.crs import get_boundary_tolerance, get_srid
from arealis.functions.geometry import bounds
from arealis.kernels.outline import FillRule, even_odd
from arealis.operators.spatial import layers, udfs
from arealis.operators.spatial.box_join import BoxIndex, build_box_index
from arealis.operators.spatial.layers import (
    tile_large_features,
    explode_pieces,
    replace_column,
)

# Geometries with few edges are not split. Larger ones are split finely, as they tend to intersect many small ones.
MAX_WHOLE_EDGES = 64
MAX_PIECE_EDGES = 28


def split_into_fragments(layer: DataFrame) -> DataFrame:
    """Replace ``geom`` with one row per fragment of the area it covers."""
    return index_polygons(layer).rows.drop("box", "level")


def tiles_to_fragments(tiles: DataFrame, fill_rule: FillRule) -> DataFrame:
    """Replace each tile's ``edges`` with one row per fragment of the area they cover under ``fill_rule``."""
    srid = get_srid(tiles, "edges")
    pieces = udfs.fill_rule_pieces(
        "edges", fill_rule, MAX_WHOLE_EDGES, MAX_PIECE_EDGES, srid
    )
    return explode_pieces(replace_column(tiles, "edges", pieces.alias("pieces")), srid)


def index_fragments(fragments: DataFrame, margin: float = 0.0) -> BoxIndex:
    return build_box_index(
        fragments.withColumn("box", bounds("edges.x0", "edges.y0", margin))
    )


def index_polygons(layer: DataFrame) -> BoxIndex:
    """Index the area that a layer covers, for overlays. Containment tests use the repaired geometries' boundaries."""
    srid, observation = get_srid(layer), Observation()
    pieces = udfs.outline_pieces(
        "geom", MAX_WHOLE_EDGES, MAX_PIECE_EDGES, srid, layers.MAX_TASK_VERTICES
    )
    with_pieces = replace_column(layer, "geom", pieces.alias("pieces"))
    with_pieces = with_pieces.observe(
        observation, expr("count_if(pieces is null) as large")
    )
    small_index = index_fragments(
        explode_pieces(with_pieces, srid), get_boundary_tolerance(srid)
    )
    if not observation.get["large"]:
        return small_index
    all_fragments = small_index.rows.drop("box", "level").unionByName(
        tiles_to_fragments(tile_large_features(layer), even_odd)
    )
    return index_fragments(all_fragments, get_boundary_tolerance(srid))


def index_rings(layer: DataFrame, margin: float = 0.0) -> BoxIndex:
    """Index a layer's unrepaired rings, for containment tests only. Spikes and collapsed rings count as boundary."""
    srid = get_srid(layer)
    pieces = udfs.ring_pieces("geom", MAX_WHOLE_EDGES, MAX_PIECE_EDGES, srid)
    with_pieces = replace_column(layer, "geom", pieces.alias("pieces"))
    return index_fragments(
        explode_pieces(with_pieces, srid), margin + get_boundary_tolerance(srid)
    )
