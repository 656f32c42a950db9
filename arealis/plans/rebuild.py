"""Resumable rebuild of the core datasets that downstream jobs depend on."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from arealis.operators.measures import Measures, apportion_measures
from arealis.plans.boundaries.layers import (
    LAYERS,
    layer_dataset_name,
    map_layers,
    save_layers,
)
from arealis.plans.boundaries.relations import load_regions
from arealis.plans.catchments.drawing import CATCHMENT_KEYS, Catchments
from arealis.plans.catchments.weights import CROSSWALK_LOCATIONS, crosswalk_to_layer
from arealis.plans.census.facts import (
    CENSUS_2011,
    facts_from,
    read_delivery,
    save_if_valid,
)
from arealis.plans.postcodes.directory import area_hierarchy
from arealis.plans.segments.model import SEGMENTATION_DATASET, save_segmentation
from arealis.plans.traffic.locations import load_locations
from arealis.plans.traffic.reports import PLACE_COLUMNS
from arealis.runtime import run_concurrently, materialise
from arealis.sources.store import DatasetStore
from arealis.sources.tables import InputTables

# Maps each job to the column whose distinct count is reported in the summary. None means report the row count.
SUMMARY_DATASETS = {
    "area_lookup": None,
    "boundary_layers": None,
    "census_facts_2011": "geo_id",
    "traffic_locations": None,
    "traffic_catchments": "location_id",
    "area_crosswalk": "geo_id",
    "catchment_facts": "location_id",
    "area_segmentation": None,
    "region_lookup": None,
}


def full_rebuild(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    delivery_dir: str | None = None,
    directory_csv: str | None = None,
    dictionary_csv: str | None = None,
    region_shapefiles: str | None = None,
) -> DataFrame:
    """Build any of the nine core datasets missing from ``output_dir`` and return the status and size of each.

    Jobs pass results downstream through the saved datasets, and independent pipelines run concurrently. If the census
    fails validation, it and its two dependent jobs are ``blocked`` while the rest are still ``saved``. Each job runs
    the same steps and reads the same source files as it does standalone.
    """
    store = DatasetStore(spark, output_dir)
    tables = InputTables(
        spark,
        input_dir,
        store.root,
        dictionary_csv,
        region_shapefiles=region_shapefiles,
    )

    def load_or_build(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if not store.exists(name):
            store.save(name, build())
        return store.load(name)

    def run_census_pipeline() -> Measures | None:
        load_or_build(
            "area_lookup",
            lambda: area_hierarchy(
                tables.from_csv("postcode_directory", directory_csv)
            ),
        )
        if not store.exists(CENSUS_2011.dataset):
            unvalidated_facts = facts_from(
                tables, delivery=read_delivery(tables, CENSUS_2011, delivery_dir)
            )
            if not save_if_valid(store, unvalidated_facts, CENSUS_2011):
                return None
        facts = facts_from(tables)
        if not store.exists(SEGMENTATION_DATASET):
            save_segmentation(
                store, SEGMENTATION_DATASET, facts, tables["segment_styles"]
            )
        return facts

    def build_traffic_locations() -> DataFrame:
        return load_or_build(
            CROSSWALK_LOCATIONS, lambda: load_locations(tables)
        ).select("location_id", *PLACE_COLUMNS)

    def run_catchment_pipeline() -> DataFrame:
        locations = load_or_build("traffic_locations", build_traffic_locations)
        catchments = load_or_build(
            "traffic_catchments", lambda: Catchments.draw(tables, locations).layer()
        )
        return load_or_build(
            "area_crosswalk", lambda: crosswalk_to_layer(tables, catchments)
        )

    def build_and_export_regions() -> DataFrame:
        lookup = materialise(load_regions(tables))
        store.export_csv("region_lookup", lookup)
        return lookup

    def run_boundary_pipeline() -> None:
        layers = map_layers(tables["area_boundaries"], tables["coastline"])
        save_layers(
            store,
            {
                name: df
                for name, df in layers.items()
                if not store.exists(layer_dataset_name(name))
            },
        )
        load_or_build("region_lookup", build_and_export_regions)

    facts, crosswalk, _ = run_concurrently(
        spark, run_census_pipeline, run_catchment_pipeline, run_boundary_pipeline
    )
    if facts:
        load_or_build(
            "catchment_facts",
            lambda: apportion_measures(
                facts, crosswalk, CATCHMENT_KEYS, "area_pct"
            ).wide(),
        )
    return _summarise(store)


def _summarise(store: DatasetStore) -> DataFrame:
    summaries = []
    for job, count_column in SUMMARY_DATASETS.items():
        dataset_names = (
            [layer_dataset_name(name) for name in LAYERS]
            if job == "boundary_layers"
            else [job]
        )
        if all(map(store.exists, dataset_names)):
            df = reduce(DataFrame.unionByName, map(store.load, dataset_names))
            summary = df.agg(
                lit(job),
                lit("saved"),
                count_distinct(count_column) if count_column else count("*"),
            )
        else:
            summary = store.spark.range(1).select(
                lit(job), lit("blocked"), lit(None).cast("bigint")
            )
        summaries.append(summary.toDF("dataset", "status", "n"))
    return reduce(DataFrame.union, summaries)
