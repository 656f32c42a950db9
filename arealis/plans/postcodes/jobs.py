"""Entry points for the postcode jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealis.functions.codes import postcode_sector
from arealis.functions.geometry import multipolygon_wkt
from arealis.operators.spatial.layers import to_degrees
from arealis.plans.boundaries.layers import british_land, small_areas
from arealis.plans.boundaries.relations import load_regions
from arealis.plans.census.dictionary import RESIDENTS_VARIABLE
from arealis.plans.census.facts import facts_from, select_residents
from arealis.plans.postcodes import directory, positions, shapes
from arealis.runtime import run_concurrently, repartition_scan
from arealis.sources.store import DatasetStore
from arealis.sources.tables import InputTables


def area_lookup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    directory_csv: str | None = None,
) -> DataFrame:
    """Read the postcode directory from CSV and save its deduplicated area hierarchy."""
    hierarchy = directory.area_hierarchy(
        InputTables(spark, input_dir).from_csv("postcode_directory", directory_csv)
    )
    return DatasetStore(spark, output_dir).save("area_lookup", hierarchy)


def postcode_area_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the postcodes, small areas and districts in each postcode area."""
    return directory.summarise_postcode_areas(
        InputTables(spark, input_dir)["postcode_directory"]
    )


def hierarchy_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the areas that have multiple parents in the directory, each with its best-fit parent."""
    return directory.find_conflicting_parents(
        InputTables(spark, input_dir)["postcode_directory"]
    )


def postcode_enrichment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    saved_dir: str | None = None,
) -> DataFrame:
    """Save and export an address enrichment lookup: small area, district, region and residents per active postcode."""
    tables = InputTables(spark, input_dir, saved_dir)
    store = DatasetStore(spark, output_dir)
    regions, facts = run_concurrently(
        spark,
        lambda: load_regions(tables),
        lambda: facts_from(tables, variables=[RESIDENTS_VARIABLE], every_area=False),
    )
    lookup = directory.enrich_postcodes(
        tables["postcode_directory"], regions, select_residents(facts)
    )
    lookup = store.save("postcode_enrichment", lookup)
    store.export_csv("postcode_enrichment", lookup)
    return lookup


def postcode_points_load(
    spark: SparkSession, input_dir: str, *, points_dir: str | None = None
) -> DataFrame:
    """Load postcodes with valid coordinates from the headerless point files and reproject to longitude and latitude."""
    points = to_degrees(
        positions.to_grid_points(
            positions.filter_valid_positions(
                _read_point_files(InputTables(spark, input_dir), points_dir)
            )
        )
    )
    points = points.withColumn("post_sector", postcode_sector("postcode"))
    return points.selectExpr(
        "postcode", "post_sector", "point.x as longitude", "point.y as latitude"
    )


def sector_centroids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the centroid of each postcode sector from its distinct positions."""
    return positions.sector_centres(InputTables(spark, input_dir)["postcode_points"])


def postcodes_in_areas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each postcode position to the small area that contains it (point in polygon)."""
    tables = InputTables(spark, input_dir)
    return positions.join_containing_areas(
        tables["postcode_points"],
        repartition_scan(small_areas(tables["area_boundaries"])),
    )


def postcode_geocode_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count active postcodes per district by whether they geocode to their listed small area, another one or none."""
    geocoded = postcodes_in_areas(spark, input_dir)
    return positions.audit_geocoding(
        InputTables(spark, input_dir)["postcode_directory"], geocoded
    )


def postcode_nearest_location(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each postcode position to the traffic location whose catchment contains it."""
    return positions.load_nearest_locations(InputTables(spark, input_dir))


def postcode_sector_shapes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    points_dir: str | None = None,
    country_shapefiles: str | None = None,
    layers_dir: str | None = None,
) -> DataFrame:
    """Build and save postcode sectors as Voronoi cells clipped to Great Britain. Fails if the dataset exists."""
    tables = InputTables(
        spark, input_dir, country_shapefiles=country_shapefiles, layers_dir=layers_dir
    )
    store = DatasetStore(spark, output_dir)
    store.require_absent("postcode_sector_shapes")
    sectors = shapes.sector_shapes(
        _read_point_files(tables, points_dir), british_land(tables["country_shapes"])
    )
    saved_sectors = store.save("postcode_sector_shapes", sectors, replace=False)
    return saved_sectors.select(
        "post_sector", "area_m2", multipolygon_wkt().alias("wkt")
    )


def postcode_unit_shapes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a Voronoi cell for each distinct postcode position, clipped to the coastline."""
    tables = InputTables(spark, input_dir)
    units = shapes.unit_shapes(
        tables["postcode_points"], repartition_scan(tables["coastline"].select("geom"))
    )
    return units.select(
        "easting", "northing", "n_postcodes", "area_m2", multipolygon_wkt().alias("wkt")
    )


def postcode_district_shapes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build best-fit postcode district boundaries by dissolving whole small areas."""
    tables = InputTables(spark, input_dir)
    districts = shapes.district_shapes(
        tables["postcode_directory"],
        repartition_scan(small_areas(tables["area_boundaries"])),
    )
    return districts.select(
        "post_district",
        "n_areas",
        "area_m2",
        "perimeter_m",
        multipolygon_wkt().alias("wkt"),
    )


def _read_point_files(tables: InputTables, points_dir: str | None) -> DataFrame:
    if points_dir:
        return positions.read_point_files(tables.spark, points_dir)
    return positions.round_trip_point_files(tables["postcode_points"])
