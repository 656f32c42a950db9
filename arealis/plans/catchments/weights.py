"""Areal interpolation weights for apportioning counts from small areas to other zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, trim

from arealis.operators.joins import with_group_share
from arealis.operators.spatial.box_join import BoxIndex
from arealis.operators.spatial.layers import to_degrees
from arealis.operators.spatial.overlay import intersect, intersect_grid, total_areas
from arealis.operators.spatial.pieces import (
    split_into_fragments,
    index_fragments,
    index_polygons,
)
from arealis.plans.boundaries.layers import (
    british_land,
    exclude_northern_ireland,
    small_areas,
)
from arealis.plans.catchments.drawing import PIECE_KEYS, Catchments, index_land
from arealis.plans.postcodes.shapes import sector_cells
from arealis.plans.traffic.locations import TrafficFilter
from arealis.runtime import (
    run_concurrently,
    materialise,
    memoise_step,
    repartition_scan,
)
from arealis.sources.tables import InputTables

CROSSWALK_LOCATIONS = "area_crosswalk_locations"


def area_weights(areas: BoxIndex, zones: BoxIndex, labels: DataFrame) -> DataFrame:
    """Compute ``area_pct``, each area's overlap with a labelled zone as a fraction of its total overlap.

    ``labels`` is joined to the overlaps on their common columns. An overlap with several labels is counted once per
    label, so they share its weight evenly. Unlabelled overlaps count towards the total and are then dropped.
    """
    overlaps = total_areas(
        intersect(areas, zones), *areas.attributes, *zones.attributes
    )
    join_keys = [name for name in overlaps.columns if name in labels.columns]
    overlaps = overlaps.join(
        labels.withColumn("labelled", lit(True)), join_keys, "left"
    ).drop(*join_keys)
    share = expr(
        "try_divide(area_m2, sum(area_m2) over (partition by geo_id))"
    )  # One row per intersecting zone
    return materialise(
        overlaps.withColumn("area_pct", share)
        .where("labelled")
        .drop("area_m2", "labelled")
    )


def crosswalk_from(
    tables: InputTables, traffic_filter: TrafficFilter = TrafficFilter()
) -> tuple[DataFrame, DataFrame]:
    """Return the weights from British small areas to traffic catchments, and the catchments' locations.

    A saved crosswalk is reused as is, regardless of the traffic it was built from, so passing a non-default
    ``traffic_filter`` when one exists raises ``ValueError``.
    """
    saved = tables.saved("area_crosswalk"), tables.saved(CROSSWALK_LOCATIONS)
    if None not in saved:
        if traffic_filter != TrafficFilter():
            raise ValueError(
                f"{tables.saved_dir} holds a crosswalk, so the traffic to draw one from cannot be chosen"
            )
        return saved
    areas = exclude_northern_ireland(small_areas(tables["area_boundaries"]))
    clipped_areas, catchments = _clip_areas_and_build_catchments(
        tables, areas, traffic_filter
    )
    return (
        area_weights(clipped_areas, catchments.cells, catchments.labels()),
        catchments.locations,
    )


def crosswalk_to_layer(tables: InputTables, catchments: DataFrame) -> DataFrame:
    """Compute the weights from British small areas to the catchments in a saved layer."""
    areas = exclude_northern_ireland(small_areas(tables["area_boundaries"]))
    pieces = catchments.where("location_id is null or location_id = site_id").select(
        *PIECE_KEYS, "geom"
    )
    indexes = run_concurrently(
        tables.spark,
        lambda: _index_in_degrees(areas),
        lambda: _index_in_degrees(pieces),
    )
    return area_weights(
        *indexes,
        catchments.select(*PIECE_KEYS, "location_id", "city").dropna(
            subset="location_id"
        ),
    )


def all_land_weights(tables: InputTables) -> DataFrame:
    """Compute weights for catchments that also include land separated from their site by water."""
    clipped_areas, catchments = _clip_areas_and_build_catchments(
        tables, small_areas(tables["area_boundaries"]).drop("geo_name")
    )
    return area_weights(
        clipped_areas.select("geo_id"),
        catchments.cells,
        catchments.labels_for_all_land(),
    )


def sector_weights(tables: InputTables) -> DataFrame:
    """Compute the weights from small areas to postcode sectors."""

    def build_sector_zones() -> tuple[BoxIndex, DataFrame]:
        cells, land, sectors = sector_cells(
            tables["postcode_points"], british_land(tables["country_shapes"])
        )
        return index_fragments(intersect(cells, land)), sectors

    areas = small_areas(tables["area_boundaries"]).drop("geo_name")
    area_index, (zones, labels) = run_concurrently(
        tables.spark, lambda: _index_in_degrees(areas), build_sector_zones
    )
    return area_weights(area_index, zones, labels)


def square_weights(areas: DataFrame, width: int) -> DataFrame:
    """Compute the weights from areas to regular grid squares, keyed by their corner ``easting`` and ``northing``."""
    fragments = intersect_grid(
        split_into_fragments(areas.select("geo_id", "geom")), width
    )
    overlaps = materialise(total_areas(fragments, "geo_id", "square_x", "square_y"))
    weights = with_group_share(overlaps, "area_m2", ["geo_id"], "area_pct")
    return weights.selectExpr(
        "geo_id", "square_x as easting", "square_y as northing", "area_pct"
    )


def postcode_weights(nearest_locations: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute ``postcode_pct``, the fraction of each area's postcode points that are nearest to each location."""
    area_lookup = (
        directory.select(
            col("pcd7").alias("postcode"), trim("lsoa11cd").alias("geo_id")
        )
        .dropna()
        .distinct()
    )
    counts = (
        nearest_locations.dropna(subset="location_id")
        .join(area_lookup, "postcode")
        .groupBy("geo_id", "location_id")
        .count()
    )
    return with_group_share(
        materialise(counts), "count", ["geo_id"], "postcode_pct"
    ).drop("count")


def _clip_areas_and_build_catchments(
    tables: InputTables,
    areas: DataFrame,
    traffic_filter: TrafficFilter = TrafficFilter(),
) -> tuple[BoxIndex, Catchments]:
    """Clip the areas to land while building the catchment cells concurrently.

    Clipping the areas gives the same overlaps as clipping the cells.
    """
    get_land_index = memoise_step(lambda: index_land(tables))
    clipped_areas, catchments = run_concurrently(
        tables.spark,
        lambda: index_fragments(intersect(_index_in_degrees(areas), get_land_index())),
        lambda: Catchments.draw(tables, traffic_filter, get_land_index),
    )
    return clipped_areas, catchments


def _index_in_degrees(layer: DataFrame) -> BoxIndex:
    return index_polygons(to_degrees(repartition_scan(layer)))
