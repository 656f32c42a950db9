"""Load postcode positions and spatially join them to small areas and traffic locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from arealis.functions.aggregates import exact_mean
from arealis.functions.codes import postcode_sector
from arealis.functions.crs import BNG_SRID
from arealis.functions.geometry import has_valid_coordinates
from arealis.operators.spatial.containment import join_within
from arealis.operators.spatial.layers import StoredPoints, points_layer, to_degrees
from arealis.operators.spatial.pieces import index_rings
from arealis.operators.spatial.proximity import join_nearest
from arealis.plans.postcodes.directory import active_postcodes
from arealis.plans.traffic.locations import load_locations, distinct_sites
from arealis.runtime import run_concurrently, new_scratch_path
from arealis.sources.csv import (
    LOSSLESS_NULL_VALUE,
    escape_strings,
    read_csv,
    unescape_strings,
    write_csv,
)
from arealis.sources.tables import InputTables

FILE_SCHEMA = "postcode string, quality int, easting double, northing double"


def round_trip_point_files(points: DataFrame) -> DataFrame:
    """Write the points in their published format (headerless CSV split by ``source_file``) and read them back."""
    scratch_dir = new_scratch_path(points.sparkSession, "postcode-points")
    write_csv(
        escape_strings(points),
        scratch_dir,
        header=False,
        missing=LOSSLESS_NULL_VALUE,
        split_by="source_file",
    )
    return unescape_strings(read_point_files(points.sparkSession, scratch_dir))


def read_point_files(spark: SparkSession, points_dir: str) -> DataFrame:
    """Read postcode, easting and northing (fields 1, 3 and 4) from all headerless CSV files under ``points_dir``."""
    return read_csv(
        spark, points_dir, FILE_SCHEMA, header=False, missing=LOSSLESS_NULL_VALUE
    ).drop("quality")


def filter_valid_positions(points: DataFrame) -> DataFrame:
    """Drop postcodes with a null coordinate or the (0, 0) sentinel for an unknown position."""
    non_null_points = points.select("postcode", "easting", "northing").dropna(
        subset=["easting", "northing"]
    )
    return non_null_points.where(has_valid_coordinates(col("easting"), col("northing")))


def to_grid_points(positions: DataFrame) -> DataFrame:
    return points_layer(positions, "easting", "northing", BNG_SRID)


def sector_centres(points: DataFrame) -> DataFrame:
    """Return the count and the mean longitude and latitude of each sector's distinct positions."""
    positions = filter_valid_positions(points).select(
        postcode_sector("postcode").alias("post_sector"), "easting", "northing"
    )
    return (
        to_degrees(to_grid_points(positions.distinct()))
        .groupBy("post_sector")
        .agg(
            count("*").alias("n_points"),
            exact_mean(col("point.x")).alias("longitude"),
            exact_mean(col("point.y")).alias("latitude"),
        )
    )


def join_containing_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Left join each distinct valid position to every area that contains it."""
    return join_within(
        to_grid_points(filter_valid_positions(points).distinct()), index_rings(areas)
    ).drop("point")


def load_nearest_locations(tables: InputTables) -> DataFrame:
    """Return each distinct valid position with the ``location_id`` and ``city`` of the nearest traffic location."""
    positions, sites = run_concurrently(
        tables.spark,
        lambda: StoredPoints(
            to_degrees(
                to_grid_points(
                    filter_valid_positions(tables["postcode_points"]).distinct()
                )
            )
        ),
        lambda: StoredPoints(
            distinct_sites(load_locations(tables)).selectExpr(
                "site_id as location_id", "city", "point"
            )
        ),
    )
    return join_nearest(positions, sites).drop("point")


def audit_geocoding(directory: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Count active postcodes per district by whether any of their positions falls in their listed small area."""
    geocoded_areas = geocoded.selectExpr(
        "postcode as pcd7", "geo_id", "true as has_point"
    ).distinct()
    matches = active_postcodes(directory).join(geocoded_areas, "pcd7", "left")
    status = expr("""
        case when count(has_point) = 0 then 'no_point'
             when count_if(geo_id = lsoa11cd) > 0 then 'agrees'
             when count(geo_id) > 0 then 'elsewhere'
             else 'outside' end as status
    """)
    postcode_statuses = matches.groupBy("pcd7", "ladcd").agg(status)
    return postcode_statuses.groupBy("ladcd", "status").agg(
        count("*").alias("n_postcodes")
    )
