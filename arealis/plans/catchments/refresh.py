"""Rebuild catchments for a new traffic filter and compare the builds by location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from arealis.operators.measures import Measures, apportion_measures
from arealis.plans.catchments.drawing import CATCHMENT_KEYS, Catchments
from arealis.plans.catchments.weights import CROSSWALK_LOCATIONS, crosswalk_to_layer
from arealis.plans.census.facts import select_residents
from arealis.plans.traffic.locations import TrafficFilter
from arealis.plans.traffic.reports import PLACE_COLUMNS
from arealis.runtime import run_concurrently
from arealis.sources.store import DatasetStore
from arealis.sources.tables import InputTables, load_required_datasets


def save_catchments(
    tables: InputTables, store: DatasetStore, traffic_filter: TrafficFilter
) -> None:
    """Save the locations, catchments and crosswalk for the filtered traffic. No census tables are read."""
    catchments = Catchments.draw(tables, traffic_filter)
    layer, *_ = run_concurrently(
        tables.spark,
        lambda: store.save("traffic_catchments", catchments.layer()),
        lambda: store.save(CROSSWALK_LOCATIONS, catchments.locations),
        lambda: store.save(
            "traffic_locations",
            catchments.locations.select("location_id", *PLACE_COLUMNS),
        ),
    )
    store.save("area_crosswalk", crosswalk_to_layer(tables, layer))


def save_estimates(store: DatasetStore, facts: Measures) -> None:
    """Apportion all census variables to catchments using the store's crosswalk, and save the result."""
    store.save(
        "catchment_facts",
        apportion_measures(
            facts, store.load("area_crosswalk"), CATCHMENT_KEYS, "area_pct"
        ).wide(),
    )


def summarise_build(store: DatasetStore, has_facts: bool) -> DataFrame:
    """Return each saved location's ``id``, assigned ``area_m2`` and ``residents``, keyed by raw city and coordinate strings."""
    locations, pieces, *estimates = load_required_datasets(
        store,
        CROSSWALK_LOCATIONS,
        "traffic_catchments",
        *["catchment_facts"] * has_facts,
    )
    summary = locations.join(
        pieces.groupBy("location_id").agg(F.sum("area_m2").alias("ground")),
        "location_id",
        "left",
    )
    for wide_df in estimates:
        summary = summary.join(
            select_residents(Measures.from_wide(wide_df, CATCHMENT_KEYS)).drop("city"),
            "location_id",
            "left",
        )
    return summary.selectExpr(
        *(
            "city",
            "latitude_text as latitude",
            "longitude_text as longitude",
            "location_id as id",
        ),
        "coalesce(ground, 0D) as area_m2",
        f"{'coalesce(residents, 0D)' if has_facts else 'double(null)'} as residents",
    )


def compare_builds(old_summary: DataFrame, new_summary: DataFrame) -> DataFrame:
    """Match two summaries on ``PLACE_COLUMNS``, since IDs are regenerated per build. A missing side has null values."""
    value_cols = [name for name in old_summary.columns if name not in PLACE_COLUMNS]
    combined = old_summary.withColumn("build", lit("old")).unionByName(
        new_summary.withColumn("build", lit("new"))
    )
    pivot_pairs = [(build, name) for name in value_cols for build in ("old", "new")]
    return combined.groupBy(*PLACE_COLUMNS).agg(
        *(expr(f"max(if(build = '{b}', {n}, null)) as {b}_{n}") for b, n in pivot_pairs)
    )
