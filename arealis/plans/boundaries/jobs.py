"""Job entry points for boundary layers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, flatten, lit

from arealis.functions import geometry
from arealis.functions.geometry import multipolygon_wkt
from arealis.operators.joins import with_group_share
from arealis.operators.spatial import layers as spatial
from arealis.operators.spatial.dissolve import dissolve_to_polygons
from arealis.operators.spatial.lines import link_segments
from arealis.plans.boundaries import borders, coverage, importing, layers, relations
from arealis.runtime import (
    run_concurrently,
    materialise,
    new_scratch_path,
    repartition_scan,
)
from arealis.sources.shapefile import read_shapefiles, write_layers, write_shapefiles
from arealis.sources.store import DatasetStore
from arealis.sources.tables import InputTables

NORTHERN_IRISH_AREAS = MappingProxyType({"geo_code": "geo_code like 'N%'"})

_BOUNDARY_ATTRIBUTES = "geo_code string, geo_label string"
_BOUNDS = ("box.x0 as min_x", "box.y0 as min_y", "box.x1 as max_x", "box.y1 as max_y")


def boundary_layers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    boundary_shapefiles: str | None = None,
    coastline_shapefiles: str | None = None,
) -> DataFrame:
    """Prepare and save the LSOA, MSOA, district and coastline layers as valid geometries in degrees.

    Either input can be read from a shapefile directory instead of its table. Boundary shapefiles must be in
    subdirectories named ``lsoa``, ``msoa`` and ``lad``.
    """
    tables = InputTables(spark, input_dir)
    if boundary_shapefiles:
        layer_dirs = {
            name: f"{boundary_shapefiles}/{name}" for name in layers.AREA_LAYERS
        }
        boundaries = _stack(
            {
                name: read_shapefiles(spark, layer_dirs[name], _BOUNDARY_ATTRIBUTES)
                for name in layer_dirs
            }
        )
    else:
        boundaries = tables["area_boundaries"]
    coastline = replace(tables, coastline_shapefiles=coastline_shapefiles)["coastline"]
    saved_layers = layers.save_layers(
        DatasetStore(spark, output_dir), layers.map_layers(boundaries, coastline)
    )
    return _stack(saved_layers).select(
        "layer", "geo_id", "geo_name", multipolygon_wkt().alias("wkt")
    )


def boundary_shapefile_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Round-trip each boundary layer through shapefiles and return geometry statistics for every loaded feature."""
    scratch_dir = new_scratch_path(spark, "shapefiles")
    write_shapefiles(
        InputTables(spark, input_dir)["area_boundaries"], scratch_dir, split_by="layer"
    )
    features = read_shapefiles(
        spark, scratch_dir, _BOUNDARY_ATTRIBUTES, split_by="layer"
    )
    features = features.withColumns(
        {"vertices": flatten(flatten("geom")), "edges": geometry.ring_edges()}
    )
    features = features.withColumns(
        {
            "box": geometry.bounds("vertices.x", "vertices.y"),
            "length_m": geometry.total_edge_length(),
        }
    )
    count_exprs = ("size(flatten(geom)) as n_rings", "size(vertices) as n_vertices")
    return features.selectExpr(
        "geo_code", "layer", "geo_label", *count_exprs, *_BOUNDS, "length_m"
    )


def shapefile_folder_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    shapefiles_dir: str | None = None,
    skip: Mapping[str, str] | None = NORTHERN_IRISH_AREAS,
) -> DataFrame:
    """Import every layer in a directory of polygon shapefiles unchanged and return a profile of each field.

    Layers, fields, types and coordinate systems are inferred from the files. ``skip`` maps a field name to a SQL
    predicate; in layers that have the field, matching features are skipped without being parsed. If ``shapefiles_dir``
    is omitted, the six layers in the input tables are first exported as shapefiles.
    """
    if shapefiles_dir is None:
        tables = InputTables(spark, input_dir)
        shapefiles_dir = new_scratch_path(spark, "shapefiles")
        layer_names = (*layers.LAYERS, "country_shapes", "tv_regions")
        write_layers(
            spark,
            {name: _read_raw_layer(tables, name) for name in layer_names},
            shapefiles_dir,
        )
    return importing.import_layers(
        DatasetStore(spark, output_dir), shapefiles_dir, skip or {}
    )


def layer_coverage_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    area_shapefiles: str | None = None,
    coastline_shapefiles: str | None = None,
    country_shapefiles: str | None = None,
    region_shapefiles: str | None = None,
) -> DataFrame:
    """Measure how much of each British small area is covered by the coastline, country shapes, and one or more regions.

    Each layer is read from its shapefile directory or, if none is given, from a shapefile export of its table. The
    coastline does not need an ID field. The country and region layers are saved as loaded, so that ``national_outline``,
    ``postcode_sector_shapes`` and ``region_lookup`` can use ``output_dir`` as their ``layers_dir``.
    """
    tables = InputTables(spark, input_dir)
    store = DatasetStore(spark, output_dir)
    scratch_dir = new_scratch_path(spark, "shapefiles")

    layer_dirs = {"lsoa": area_shapefiles, "coastline": coastline_shapefiles}
    layer_dirs |= {
        "country_shapes": country_shapefiles,
        "tv_regions": region_shapefiles,
    }
    write_layers(
        spark,
        {
            name: _read_raw_layer(tables, name)
            for name in layer_dirs
            if not layer_dirs[name]
        },
        scratch_dir,
    )
    area_dir, coastline_dir, country_dir, region_dir = (
        path or f"{scratch_dir}/{name}" for name, path in layer_dirs.items()
    )
    shapefile_tables = replace(
        tables,
        coastline_shapefiles=coastline_dir,
        country_shapefiles=country_dir,
        region_shapefiles=region_dir,
    )

    def read_british_areas() -> DataFrame:
        return layers.exclude_northern_ireland(
            read_shapefiles(spark, area_dir, "geo_code string").toDF("geo_id", "geom")
        )

    loaded_layers = run_concurrently(
        spark,
        lambda: materialise(read_british_areas()),
        lambda: materialise(shapefile_tables["coastline"]),
        lambda: store.save("country_shapes", shapefile_tables["country_shapes"]),
        lambda: store.save("tv_regions", shapefile_tables["tv_regions"]),
    )
    return coverage.audit_coverage(*loaded_layers)


def boundary_polygons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode the raw boundaries into one row per polygon, with its hole count, vertex count and bounding box."""
    polygons = spatial.split_polygons(
        InputTables(spark, input_dir)["area_boundaries"].select("geo_code", "geom")
    )
    polygons = polygons.withColumn("vertices", flatten("polygon")).withColumns(
        {
            "box": geometry.bounds("vertices.x", "vertices.y"),
            "wkt": geometry.polygon_wkt("polygon"),
        }
    )
    count_exprs = ("size(polygon) - 1 as n_holes", "size(vertices) as n_vertices")
    return polygons.selectExpr("geo_code", "polygon_no", *count_exprs, *_BOUNDS, "wkt")


def boundary_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    """Repair each boundary into an equivalent valid multipolygon, with its area and count of polygons of at least 1 m2."""
    repaired = spatial.repair_geometries(
        repartition_scan(
            InputTables(spark, input_dir)["area_boundaries"].select("geo_code", "geom")
        )
    )
    return repaired.withColumn("areas", geometry.polygon_areas()).select(
        "geo_code",
        expr("aggregate(areas, 0D, (total, area) -> total + area) as area_m2"),
        expr("size(filter(areas, area -> area >= 1)) as n_polygons"),
        multipolygon_wkt().alias("wkt"),
    )


def area_centroids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the area-weighted centroid of each boundary as longitude and latitude."""
    boundaries = repartition_scan(
        InputTables(spark, input_dir)["area_boundaries"].drop("geo_label")
    )
    centroids = spatial.centroids(spatial.to_degrees(boundaries))
    return centroids.selectExpr(
        "geo_code", "layer", "point.x as longitude", "point.y as latitude"
    )


def country_land_areas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the true surface area of each country feature and its share of the country's total."""
    areas = spatial.areas(
        repartition_scan(InputTables(spark, input_dir)["country_shapes"])
    )
    return with_group_share(areas, "area_m2", ["name_1"], "share")


def national_outline(
    spark: SparkSession,
    input_dir: str,
    *,
    country_shapefiles: str | None = None,
    layers_dir: str | None = None,
) -> DataFrame:
    """Dissolve the countries of Great Britain into a simplified outline, with one row per polygon."""
    tables = InputTables(
        spark, input_dir, country_shapefiles=country_shapefiles, layers_dir=layers_dir
    )
    land = layers.british_land(tables["country_shapes"])
    return dissolve_to_polygons(land, layers.OUTLINE_TOLERANCE).select(
        geometry.polygon_wkt("geom[0]").alias("wkt")
    )


def area_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return pairs of adjacent small areas and the length of their shared border in metres."""
    return relations.neighbours(
        repartition_scan(
            layers.small_areas(InputTables(spark, input_dir)["area_boundaries"])
        )
    )


def border_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge small-area borders into deduplicated linestrings in grid metres, classified by border level.

    A line continues through each vertex where exactly two segments of its class meet. Other classes do not split it.
    """
    segments = borders.classify_segments(
        repartition_scan(
            InputTables(spark, input_dir)["area_boundaries"].drop("geo_label")
        )
    )
    return borders.describe_lines(link_segments(segments))


def boundary_overlap_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find overlapping areas within each layer, which would be double-counted in an overlay."""
    return relations.overlaps(
        repartition_scan(InputTables(spark, input_dir)["area_boundaries"])
    )


def region_lookup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    region_shapefiles: str | None = None,
    layers_dir: str | None = None,
) -> DataFrame:
    """Assign each small area to the TV regions containing its centroid, then save the lookup and export it as CSV."""
    tables = InputTables(
        spark, input_dir, region_shapefiles=region_shapefiles, layers_dir=layers_dir
    )
    store = DatasetStore(spark, output_dir)
    lookup = store.save("region_lookup", relations.load_regions(tables))
    store.export_csv("region_lookup", lookup)
    return lookup


def area_region_overlay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Intersect British small areas with TV regions and return each area's share in each region."""
    tables = InputTables(spark, input_dir)
    areas = layers.exclude_northern_ireland(
        layers.small_areas(tables["area_boundaries"])
    ).drop("geo_name")
    intersections = relations.clip_to_regions(
        spatial.to_degrees(repartition_scan(areas)),
        tables["tv_regions"].drop("macro_name"),
    )
    return intersections.select(
        "geo_id",
        "region_id",
        "region_name",
        "area_m2",
        "share",
        multipolygon_wkt().alias("wkt"),
    )


def regions_on_land(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clip the TV regions to each coastline feature."""
    tables = InputTables(spark, input_dir)
    clipped = relations.clip(
        tables["tv_regions"].drop("macro_name"),
        spatial.to_degrees(repartition_scan(tables["coastline"])),
    )
    return clipped.select(
        "region_id",
        "feature_id",
        "region_name",
        "area_m2",
        multipolygon_wkt().alias("wkt"),
    )


def _read_raw_layer(tables: InputTables, name: str) -> DataFrame:
    """Read one layer with the same attribute columns as its shapefiles."""
    if name in layers.AREA_LAYERS:
        return tables["area_boundaries"].where(col("layer") == name).drop("layer")
    return tables[name]


def _stack(layers_by_name: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [df.withColumn("layer", lit(name)) for name, df in layers_by_name.items()],
    )
