"""Per-feature operators on a layer.

Only features with more than ``MAX_TASK_VERTICES`` vertices are shuffled: they are split into tiles, whose edge
intersections are computed in parallel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    flatten,
    isnull,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    xxhash64,
)

from arealis.functions import geometry
from arealis.functions.crs import WGS84_SRID, get_srid, alias_with_srid, with_srid
from arealis.kernels.outline import even_odd
from arealis.operators.spatial import udfs
from arealis.operators.spatial.welding import weld_any_size
from arealis.runtime import materialise, materialise_with_metrics, get_task_count

MAX_TASK_VERTICES = 50_000
TILE_EDGES = 6_000

# Takes the large features' attributes and their tile outlines, both keyed by ``feature_no``, and adds a result column.
TileAggregator = Callable[[DataFrame, DataFrame], DataFrame]


class StoredPoints:
    """A materialised layer of non-null points, with their count and bounding box."""

    def __init__(self, points: DataFrame):
        self.srid = get_srid(points, "point")
        self.rows, metrics = materialise_with_metrics(
            points, n=count("*"), extent=geometry.point_extent()
        )
        self.count = metrics["n"]
        self.extent = geometry.Box(*metrics["extent"]) if self.count else None


def points_layer(rows: DataFrame, x: str, y: str, srid: int) -> DataFrame:
    """Add a ``point`` column, which is null if either coordinate is null."""
    point = expr(
        f"if({x} is null or {y} is null, null, named_struct('x', double({x}), 'y', double({y})))"
    )
    return rows.select("*", alias_with_srid(point, "point", srid))


def to_degrees(layer: DataFrame) -> DataFrame:
    """Reproject a polygon or point layer to longitude and latitude, vertex by vertex."""
    column, reproject = (
        ("geom", udfs.shape_in_degrees)
        if "geom" in layer.columns
        else ("point", udfs.point_in_degrees)
    )
    if get_srid(layer, column) == WGS84_SRID:
        return layer
    return replace_column(
        layer, column, alias_with_srid(reproject(column), column, WGS84_SRID)
    )


def repair_geometries(layer: DataFrame) -> DataFrame:
    """Convert each geometry to a valid multipolygon covering the same area, or an empty one if it has no area."""
    return _with_valid_shapes(layer, lambda geom: geom)


def simplify(layer: DataFrame, tolerance: float) -> DataFrame:
    """Repair and simplify each geometry. Validity, polygons and holes are preserved, but shared boundaries are not."""
    return _with_valid_shapes(
        layer, lambda geom: udfs.simplify_shape(geom, tolerance, get_srid(layer))
    )


def areas(layer: DataFrame) -> DataFrame:
    """Replace ``geom`` with ``area_m2``."""
    area = geometry.ground_area("edges", get_srid(layer)).alias("area_m2")

    def sum_tile_areas(features: DataFrame, outlines: DataFrame) -> DataFrame:
        totals = outlines.groupBy("feature_no").agg(F.sum(area).alias("area_m2"))
        return features.join(totals, "feature_no", "left").fillna({"area_m2": 0.0})

    return _with_measure(layer, area, sum_tile_areas)


def centroids(layer: DataFrame) -> DataFrame:
    """Replace ``geom`` with ``point``, its area-weighted centroid, which may lie outside the geometry."""
    srid = get_srid(layer)

    def combine_tile_centroids(features: DataFrame, outlines: DataFrame) -> DataFrame:
        tiles = outlines.withColumns(
            {"centre": geometry.centroid(), "weight": geometry.planar_area()}
        )
        weighted_mean = struct(
            *(
                expr(f"sum(weight * centre.{axis}) / sum(weight)").alias(axis)
                for axis in "xy"
            )
        )
        feature_centroids = (
            tiles.where("weight > 0")
            .groupBy("feature_no")
            .agg(alias_with_srid(weighted_mean, "point", srid))
        )
        return features.join(feature_centroids, "feature_no", "left")

    return _with_measure(
        layer,
        alias_with_srid(geometry.centroid(), "point", srid),
        combine_tile_centroids,
    )


def small_feature_outlines(layer: DataFrame) -> DataFrame:
    """Replace ``geom`` with ``edges``, the outline of the area it covers, or null for a large feature."""
    srid = get_srid(layer)
    return replace_column(
        layer,
        "geom",
        alias_with_srid(
            udfs.shape_outline("geom", srid, MAX_TASK_VERTICES), "edges", srid
        ),
    )


def large_feature_outlines(layer: DataFrame) -> DataFrame:
    """Return the outlines that :func:`small_feature_outlines` skips, as one row of ``edges`` per tile."""
    srid = get_srid(layer)
    return replace_column(
        tile_large_features(layer),
        "edges",
        alias_with_srid(udfs.combine_outlines("edges", even_odd, srid), "edges", srid),
    )


def tile_large_features(layer: DataFrame) -> DataFrame:
    """Split the rings of large features into tiles of ``edges`` and repartition. Intersections are not yet resolved."""
    tiles = udfs.ring_pieces("geom", TILE_EDGES, TILE_EDGES, get_srid(layer)).alias(
        "pieces"
    )
    tiles = explode_pieces(
        replace_column(_filter_large_features(layer), "geom", tiles), get_srid(layer)
    )
    return tiles.repartition(get_task_count(layer.sparkSession), xxhash64("edges"))


def explode_pieces(df: DataFrame, srid: int) -> DataFrame:
    """Explode the ``pieces`` array into one row of ``edges`` per piece."""
    return with_srid(
        replace_column(df, "pieces", explode("pieces").alias("edges")), srid, "edges"
    )


def split_polygons(layer: DataFrame) -> DataFrame:
    """Explode ``geom`` into one row per ``polygon``, with a 1-based ``polygon_no``."""
    polygons = replace_column(
        layer, "geom", posexplode("geom").alias("polygon_no", "polygon")
    )
    return polygons.withColumn("polygon_no", col("polygon_no") + 1)


def replace_column(rows: DataFrame, old: str, new: Column) -> DataFrame:
    return rows.select(*(new if name == old else name for name in rows.columns))


def _filter_large_features(layer: DataFrame) -> DataFrame:
    return layer.where(size(flatten(flatten("geom"))) > MAX_TASK_VERTICES)


def _with_valid_shapes(
    layer: DataFrame, postprocess: Callable[[Column], Column]
) -> DataFrame:
    srid = get_srid(layer)
    small = replace_column(
        layer,
        "geom",
        alias_with_srid(
            postprocess(udfs.make_valid("geom", srid, MAX_TASK_VERTICES)), "geom", srid
        ),
    )

    def merge_tile_outlines(features: DataFrame, outlines: DataFrame) -> DataFrame:
        merged = features.join(
            weld_any_size(outlines, "feature_no"), "feature_no", "left"
        )
        return replace_column(
            merged,
            "geom",
            alias_with_srid(postprocess(coalesce("geom", array())), "geom", srid),
        )

    return _merge_large_feature_results(
        layer, small.withColumn("is_large", isnull("geom")), merge_tile_outlines
    )


def _with_measure(
    layer: DataFrame, measure: Column, aggregate_tiles: TileAggregator
) -> DataFrame:
    small = replace_column(
        small_feature_outlines(layer).withColumn("is_large", isnull("edges")),
        "edges",
        measure,
    )
    return _merge_large_feature_results(layer, small, aggregate_tiles)


def _merge_large_feature_results(
    layer: DataFrame, small: DataFrame, aggregate_tiles: TileAggregator
) -> DataFrame:
    """Materialise the small-feature results and add those of any large features, computed from their tile outlines."""
    small, metrics = materialise_with_metrics(small, n_large=count_if("is_large"))
    small = small.where("not is_large").drop("is_large")
    if not metrics["n_large"]:
        return small
    large = materialise(
        _filter_large_features(layer).withColumn(
            "feature_no", monotonically_increasing_id()
        )
    )
    large_results = aggregate_tiles(
        large.drop("geom"), large_feature_outlines(large.select("feature_no", "geom"))
    )
    return small.unionByName(materialise(large_results.drop("feature_no")))
