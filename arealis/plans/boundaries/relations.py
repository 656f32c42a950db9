"""Spatial relationships between areas and TV regions: adjacency, overlap, containment and clipping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline

from arealis.functions.crs import require_same_srid, get_srid
from arealis.functions.geometry import ring_edges
from arealis.operators.joins import split_hot_keys
from arealis.operators.spatial.containment import join_within
from arealis.operators.spatial.layers import centroids, to_degrees
from arealis.operators.spatial.overlay import intersect, total_areas, merge_fragments
from arealis.operators.spatial.pieces import index_polygons, index_rings
from arealis.plans.boundaries.layers import exclude_northern_ireland, small_areas
from arealis.runtime import run_concurrently, materialise, repartition_scan
from arealis.sources.tables import InputTables

MIN_OVERLAP_M2 = 1.0


def undirected_segments(layer: DataFrame) -> DataFrame:
    """Explode ``geom`` into one ``x0, y0, x1, y1`` row per edge of non-zero length, with the endpoints sorted."""
    attribute_cols = [name for name in layer.columns if name != "geom"]
    edges = layer.select(*attribute_cols, inline(ring_edges())).where(
        "x0 != x1 or y0 != y1"
    )
    is_ordered = "x0 < x1 or (x0 = x1 and y0 < y1)"
    endpoints_expr = f"inline(array(if({is_ordered}, struct(x0, y0, x1, y1), struct(x1 as x0, y1 as y0, x0 as x1, y0 as y1))))"
    return edges.selectExpr(*attribute_cols, endpoints_expr)


def neighbours(areas: DataFrame) -> DataFrame:
    """Return pairs ``geo_id < neighbour_id`` that share identical segments, with their total length as ``border_m``."""
    segments = materialise(
        undirected_segments(areas.select("geo_id", "geom")).distinct()
    )
    left, right, join_keys = split_hot_keys(
        segments, segments, ["x0", "y0", "x1", "y1"], "geo_id"
    )
    shared_segments = left.join(
        right.withColumnRenamed("geo_id", "neighbour_id"), join_keys
    )
    pairs = shared_segments.where("geo_id < neighbour_id").groupBy(
        "geo_id", "neighbour_id"
    )
    return pairs.agg(expr("sum(hypot(x1 - x0, y1 - y0)) as border_m"))


def overlaps(boundaries: DataFrame) -> DataFrame:
    """Return pairs ``geo_id < other_id`` in the same ``layer`` whose ``overlap_m2`` exceeds ``MIN_OVERLAP_M2``."""
    left_index = index_polygons(
        boundaries.selectExpr("layer", "geo_code as geo_id", "geom")
    )
    right_index = left_index.select(
        col("layer").alias("other_layer"), col("geo_id").alias("other_id")
    )
    intersections = intersect(
        left_index, right_index, "layer = other_layer and geo_id < other_id"
    )
    overlap_areas = total_areas(intersections, "layer", "geo_id", "other_id").where(
        col("area_m2") > MIN_OVERLAP_M2
    )
    return overlap_areas.withColumnRenamed("area_m2", "overlap_m2")


def assign_regions(areas: DataFrame, regions: DataFrame) -> DataFrame:
    """Left join each area to every region that contains its centroid. Unmatched areas get null region attributes."""
    require_same_srid(get_srid(areas), get_srid(regions))
    area_centroids, region_index = run_concurrently(
        areas.sparkSession, lambda: centroids(areas), lambda: index_rings(regions)
    )
    return join_within(area_centroids, region_index).drop("point")


def load_regions(tables: InputTables) -> DataFrame:
    """Load the lookup from British small areas to TV regions, or compute it if none is saved."""
    if (saved_lookup := tables.saved("region_lookup")) is not None:
        return saved_lookup
    areas = exclude_northern_ireland(small_areas(tables["area_boundaries"])).drop(
        "geo_name"
    )
    return assign_regions(
        to_degrees(repartition_scan(areas)), to_degrees(tables["tv_regions"])
    )


def clip(layer: DataFrame, mask: DataFrame) -> DataFrame:
    """Return one row per overlapping feature pair, with both sides' attributes and the overlap's ``geom`` and ``area_m2``."""
    layer_index, mask_index = run_concurrently(
        layer.sparkSession, lambda: index_polygons(layer), lambda: index_polygons(mask)
    )
    return merge_fragments(
        intersect(layer_index, mask_index),
        *layer_index.attributes,
        *mask_index.attributes,
        any_size=True,
    )


def clip_to_regions(areas: DataFrame, regions: DataFrame) -> DataFrame:
    """Clip areas to regions and add ``share``, the fraction of the source area covered by each intersection."""
    area_index, region_index = run_concurrently(
        areas.sparkSession,
        lambda: index_polygons(areas),
        lambda: index_polygons(regions),
    )
    intersections = merge_fragments(
        intersect(area_index, region_index),
        *area_index.attributes,
        *region_index.attributes,
    )
    area_totals = total_areas(area_index.rows, "geo_id").withColumnRenamed(
        "area_m2", "own_m2"
    )
    return (
        intersections.join(area_totals, "geo_id")
        .withColumn("share", col("area_m2") / col("own_m2"))
        .drop("own_m2")
    )
