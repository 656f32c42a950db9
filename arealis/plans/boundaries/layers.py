"""Select the published boundary layers and prepare them for mapping."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from arealis.functions.codes import country
from arealis.operators.spatial.layers import repair_geometries, simplify, to_degrees
from arealis.runtime import run_concurrently, repartition_scan
from arealis.sources.store import DatasetStore

AREA_LAYERS = ("lsoa", "msoa", "lad")
LAYERS = (*AREA_LAYERS, "coastline")

# Simplification tolerances in degrees. Layers not listed here are not simplified.
SIMPLIFY_TOLERANCES = {"lsoa": 0.0005, "msoa": 0.0005}
OUTLINE_TOLERANCE = 0.001


def select_layer(boundaries: DataFrame, layer_name: str) -> DataFrame:
    return boundaries.where(col("layer") == layer_name).selectExpr(
        "geo_code as geo_id", "geo_label as geo_name", "geom"
    )


def small_areas(boundaries: DataFrame) -> DataFrame:
    return select_layer(boundaries, "lsoa")


def exclude_northern_ireland(areas: DataFrame) -> DataFrame:
    return areas.where(country("geo_id") != "N")


def british_land(country_shapes: DataFrame) -> DataFrame:
    """The features of every named country but Northern Ireland, in degrees."""
    return to_degrees(
        repartition_scan(
            country_shapes.where(col("name_1") != "Northern Ireland").select("geom")
        )
    )


def prepare_layer(features: DataFrame, layer_name: str) -> DataFrame:
    """Return valid geometries reprojected to degrees, simplified if the layer has a configured tolerance."""
    features = to_degrees(features)
    return (
        simplify(features, SIMPLIFY_TOLERANCES[layer_name])
        if layer_name in SIMPLIFY_TOLERANCES
        else repair_geometries(features)
    )


def map_layers(boundaries: DataFrame, coastline: DataFrame) -> dict[str, DataFrame]:
    """Return the four Great Britain layers by name, each with ``geo_id``, ``geo_name`` and the unmodified ``geom``."""
    return {
        "lsoa": exclude_northern_ireland(select_layer(boundaries, "lsoa")),
        "msoa": exclude_northern_ireland(select_layer(boundaries, "msoa")),
        "lad": select_layer(boundaries, "lad").where(
            country("geo_id").isin("E", "W", "S")
        ),
        "coastline": coastline.selectExpr(
            "string(feature_id) as geo_id", "string(null) as geo_name", "geom"
        ),
    }


def layer_dataset_name(layer_name: str) -> str:
    return f"shapes_{layer_name}"


def save_layers(
    store: DatasetStore, layers: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Prepare and save the layers concurrently."""

    def save_layer(name: str) -> DataFrame:
        return store.save(
            layer_dataset_name(name),
            prepare_layer(repartition_scan(layers[name]), name),
        )

    return dict(
        zip(
            layers,
            run_concurrently(
                store.spark, *(partial(save_layer, name) for name in layers)
            ),
        )
    )
