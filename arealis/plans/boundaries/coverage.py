"""Audit how consistently layers from different publishers cover the small areas."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from arealis.operators.spatial.cover import coverage_shares, index_cover
from arealis.operators.spatial.layers import to_degrees
from arealis.operators.spatial.overlay import total_areas
from arealis.operators.spatial.pieces import index_polygons
from arealis.plans.boundaries.layers import british_land
from arealis.runtime import run_concurrently, repartition_scan


def audit_coverage(
    areas: DataFrame, coastline: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return each area's ``area_m2`` and its shares within the coastline, British land, any region and multiple regions.

    A share below 1 means that an overlay with that layer loses area, and ``contested_share`` is the fraction that it
    double-counts. Each layer may use either coordinate system. Areas with empty geometry have null shares.
    """
    # Each layer is keyed by its share column names, in order of coverage depth.
    layers = {
        ("coast_share",): to_degrees(repartition_scan(coastline.select("geom"))),
        ("land_share",): british_land(countries),
        ("region_share", "contested_share"): to_degrees(
            repartition_scan(regions.select("geom"))
        ),
    }
    area_index, *cover_indexes = run_concurrently(
        areas.sparkSession,
        lambda: index_polygons(
            to_degrees(repartition_scan(areas.select("geo_id", "geom")))
        ),
        *(partial(index_cover, layer, len(names)) for names, layer in layers.items()),
    )
    metric_dfs = [
        total_areas(area_index.rows, "geo_id").selectExpr(
            "geo_id", "'area_m2' as figure", "area_m2 as value"
        )
    ]
    for names, cover_index in zip(layers, cover_indexes):
        metric_dfs.append(
            coverage_shares(area_index, cover_index).select(
                "geo_id", lit(list(names))[col("depth") - 1], "share"
            )
        )
    share_columns = [name for names in layers for name in names]
    pivoted = (
        reduce(DataFrame.union, metric_dfs)
        .groupBy("geo_id")
        .pivot("figure", ["area_m2", *share_columns])
        .max("value")
    )
    all_areas = areas.select("geo_id").join(pivoted, "geo_id", "left")
    return all_areas.selectExpr(
        "geo_id",
        "coalesce(area_m2, 0D) as area_m2",
        *(
            f"if(area_m2 is null, null, coalesce({name}, 0D)) as {name}"
            for name in share_columns
        ),
    )
