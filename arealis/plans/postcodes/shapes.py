"""Derive boundaries for postcode units, sectors and districts, which are only published as points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from arealis.functions import geometry
from arealis.functions.crs import WGS84_SRID
from arealis.operators.spatial.box_join import BoxIndex
from arealis.operators.spatial.dissolve import dissolve, index_union
from arealis.operators.spatial.layers import StoredPoints, points_layer
from arealis.operators.spatial.overlay import (
    intersect,
    merge_fragments,
    merge_fragments_for_keys,
)
from arealis.operators.spatial.voronoi import index_voronoi_cells
from arealis.plans.postcodes.directory import best_fit_districts
from arealis.plans.postcodes.positions import (
    filter_valid_positions,
    to_grid_points,
    sector_centres,
)
from arealis.runtime import run_concurrently, materialise


def sector_cells(
    points: DataFrame, land: DataFrame
) -> tuple[BoxIndex, BoxIndex, DataFrame]:
    """Return the Voronoi cells of the distinct centroids (``point``), the land union and each sector's centroid."""

    def compute_centroids() -> tuple[DataFrame, StoredPoints]:
        centroids = points_layer(
            sector_centres(points), "longitude", "latitude", WGS84_SRID
        )
        centroids = materialise(centroids.select("post_sector", "point"))
        return centroids, StoredPoints(centroids.select("point").distinct())

    (sectors, sites), land_index = run_concurrently(
        land.sparkSession, compute_centroids, lambda: index_union(land)
    )
    return index_voronoi_cells(sites, land_index.extent), land_index, sectors


def sector_shapes(points: DataFrame, land: DataFrame) -> DataFrame:
    """Return ``post_sector``, ``geom`` and ``area_m2``. Sectors that share a centroid each get the whole cell.

    Cells are labelled before clipping, so a sector with an offshore centroid keeps the land in its cell.
    """
    cells, land_index, sectors = sector_cells(points, land)
    return sectors.join(
        merge_fragments(intersect(cells, land_index), "point"), "point"
    ).drop("point")


def unit_shapes(points: DataFrame, land: DataFrame) -> DataFrame:
    """Return each distinct position with ``n_postcodes`` and its Voronoi cell clipped to land, which may be empty."""
    positions = (
        filter_valid_positions(points)
        .groupBy("easting", "northing")
        .agg(count_distinct("postcode").alias("n_postcodes"))
    )
    sites, land_index = run_concurrently(
        points.sparkSession,
        lambda: StoredPoints(to_grid_points(positions)),
        lambda: index_union(land),
    )
    cells = index_voronoi_cells(sites, land_index.extent).select(*positions.columns)
    return merge_fragments_for_keys(
        sites.rows.select(*positions.columns), intersect(cells, land_index)
    )


def district_shapes(directory: DataFrame, areas: DataFrame) -> DataFrame:
    """Dissolve whole small areas into postcode districts, assigning each to the district with most of its postcodes."""
    assigned_areas = materialise(
        areas.select("geo_id", "geom").join(best_fit_districts(directory), "geo_id")
    )
    shapes = dissolve(assigned_areas, "post_district").withColumn(
        "edges", geometry.ring_edges()
    )
    shapes = shapes.withColumn("perimeter_m", geometry.total_edge_length()).drop(
        "edges"
    )
    area_counts = assigned_areas.groupBy("post_district").agg(
        count("*").alias("n_areas")
    )
    return area_counts.join(shapes, "post_district", "left").fillna(
        {"area_m2": 0.0, "perimeter_m": 0.0}
    )
