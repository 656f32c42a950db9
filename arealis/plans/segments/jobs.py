"""Entry points for the segmentation jobs. All use the 2011 census unless stated otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from arealis.operators.kmeans import assign_clusters, fit_centres
from arealis.operators.measures import Measures
from arealis.operators.neighbours import nearest_neighbours
from arealis.operators.vectors import principal_components
from arealis.plans.boundaries.layers import (
    exclude_northern_ireland,
    prepare_layer,
    small_areas,
)
from arealis.plans.boundaries.relations import neighbours, load_regions
from arealis.plans.catchments.weights import crosswalk_from, sector_weights
from arealis.plans.census.facts import (
    CENSUS_2011,
    CENSUS_2021,
    facts_from,
    select_residents,
    save_if_valid,
)
from arealis.plans.segments import features, model, profiles, targeting, zones
from arealis.plans.traffic.jobs import traffic_report
from arealis.plans.traffic.locations import with_location_ids
from arealis.runtime import (
    run_concurrently,
    materialise,
    create_empty_df,
    repartition_scan,
)
from arealis.sources.store import DatasetStore
from arealis.sources.tables import InputTables, load_required_datasets


def standardised_rates(
    spark: SparkSession,
    input_dir: str,
    *,
    exempt: Sequence[str] = (),
    saved_dir: str | None = None,
) -> DataFrame:
    """Return the rate per resident and z-score for each usable area and variable. ``exempt`` ones are not divided."""
    rates = features.usable_rates(
        facts_from(InputTables(spark, input_dir, saved_dir)), exempt
    )
    scaling = features.Scaling.fit(rates)
    return features.explode_variables(scaling.apply(rates).drop("residents"), scaling)


def approx_rate_quartiles(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Compute approximate national quartile breaks of each rate per resident, for map legends."""
    return features.rate_quartiles(
        features.usable_rates(facts_from(InputTables(spark, input_dir, saved_dir)))
    )


def area_segmentation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    facts: DataFrame | None = None,
    dataset: str = model.SEGMENTATION_DATASET,
    n_segments: int = model.N_SEGMENTS,
    seed: int = model.SEED,
    exempt: Sequence[str] = (),
    saved_dir: str | None = None,
) -> DataFrame:
    """Cluster small areas into segments (twelve by default) and save the model and the assignments.

    ``facts`` can be any wide fact table with ``geo_id`` and one column per variable, such as the saved 2021 facts.
    ``exempt`` lists variables that are not divided by residents, such as a density.
    """
    tables = InputTables(spark, input_dir, saved_dir)
    measures = (
        facts_from(tables) if facts is None else Measures.from_wide(facts, ["geo_id"])
    )
    store = DatasetStore(spark, output_dir)
    styles = tables["segment_styles"]
    return model.save_segmentation(
        store, dataset, measures, styles, k=n_segments, seed=seed, exempt=exempt
    )


def area_segmentation_2021(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    saved_dir: str | None = None,
) -> DataFrame:
    """Fit a new twelve-segment model on the 2021 facts and save the result as a separate dataset."""
    facts = facts_from(InputTables(spark, input_dir, saved_dir), CENSUS_2021).wide()
    return area_segmentation(
        spark, input_dir, output_dir, facts=facts, dataset="area_segmentation_2021"
    )


def segment_sizes(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Return each segment's area count, residents and population share, to identify segments too small to use."""
    tables = InputTables(spark, input_dir, saved_dir)
    _, clustered = model.segments_from(tables, facts_from(tables))
    return profiles.compute_segment_sizes(clustered)


def segment_profiles(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Return each segment's size and mean rates, to help with naming the segments."""
    tables = InputTables(spark, input_dir, saved_dir)
    fitted_model, clustered = model.segments_from(tables, facts_from(tables))
    return profiles.describe_segments(clustered, fitted_model.scaling)


def segment_map_layer(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    saved_dir: str | None = None,
) -> DataFrame:
    """Save the prepared small-area layer with segment number, name and colour, and return it without geometry."""
    tables = InputTables(spark, input_dir, saved_dir)
    shapes = prepare_layer(
        repartition_scan(
            exclude_northern_ireland(small_areas(tables["area_boundaries"]))
        ),
        "lsoa",
    )
    _, clustered = model.segments_from(tables, facts := facts_from(tables))
    layer = shapes.join(
        model.style_areas(facts, clustered, tables["segment_styles"]), "geo_id", "left"
    )
    return DatasetStore(spark, output_dir).save("segment_map_layer", layer).drop("geom")


def segment_count_sweep(
    spark: SparkSession,
    input_dir: str,
    *,
    sizes: Sequence[int] = (4, 8, 12, 16, 20),
    saved_dir: str | None = None,
) -> DataFrame:
    """Fit k-means for each k in ``sizes`` and return each area's squared distance to its centre, for choosing k."""
    _, vectors = features.standardise_rates(
        facts_from(InputTables(spark, input_dir, saved_dir))
    )
    # Enable the fit guard only for the default k, so that its result matches the baseline segmentation.
    centre_sets = run_concurrently(
        spark,
        *(
            partial(fit_centres, vectors, k, model.SEED, k == model.N_SEGMENTS)
            for k in sizes
        ),
    )
    assignments = [
        assign_clusters(vectors.rows, centres).withColumn("k", lit(k))
        for k, centres in zip(sizes, centre_sets)
    ]
    return reduce(DataFrame.unionByName, assignments).select(
        "k", "geo_id", "cluster", "squared_distance"
    )


def segments_from_fixed_start(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Cluster areas into twelve segments with deterministic initialisation, so the result is exactly reproducible."""
    clustered = model.fixed_segments(
        facts_from(InputTables(spark, input_dir, saved_dir))
    )
    return clustered.selectExpr(
        "geo_id", "cluster", "sqrt(squared_distance) as distance"
    )


def segment_scoring_2021(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    saved_dir: str | None = None,
) -> DataFrame:
    """Save the 2011 model and score the 2021 facts with it, without refitting, to show which areas changed segment."""
    tables = InputTables(spark, input_dir, saved_dir)
    store = DatasetStore(spark, output_dir)
    (fitted_model, clustered), facts_2021 = run_concurrently(
        spark,
        lambda: model.segments_from(tables, facts_from(tables)),
        lambda: facts_from(tables, CENSUS_2021),
    )
    scores = model.SegmentModel.read(fitted_model.save(store, "segment_model")).score(
        facts_2021
    )
    return (
        facts_2021.rows.select("geo_id")
        .join(
            clustered.selectExpr("geo_id", "cluster as cluster_2011"), "geo_id", "left"
        )
        .join(scores, "geo_id", "left")
        .selectExpr(
            "geo_id",
            "cluster is not null as scored",
            "cluster_2011",
            "cluster as cluster_2021",
            "sqrt(squared_distance) as distance",
        )
    )


def view_segment_mix(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Estimate how each view's sessions are distributed across segments."""
    tables = InputTables(spark, input_dir, saved_dir)
    (_, clustered), (crosswalk, visits) = run_concurrently(
        spark,
        lambda: model.segments_from(tables, facts_from(tables)),
        lambda: _load_crosswalk_and_visits(tables, input_dir),
    )
    return profiles.segment_mix(clustered, crosswalk, visits)


def segment_reach_by_region(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Index each segment's population share per television macro region. Above 100 means over-represented.

    With ``saved_dir``, only the saved facts, segments and region lookup are read: nothing is refitted, and a missing
    dataset raises an error. Without it, all three are first built in scratch space, and the result is empty if the
    census fails validation.
    """
    store = DatasetStore(spark, saved_dir)
    if saved_dir is None:
        tables = InputTables(spark, input_dir)
        measures, _ = run_concurrently(
            spark,
            lambda: facts_from(tables),
            lambda: store.save("region_lookup", load_regions(tables)),
        )
        if not save_if_valid(store, measures, CENSUS_2011):
            return create_empty_df(spark, targeting.REACH_SCHEMA)
        model.save_segmentation(
            store, model.SEGMENTATION_DATASET, measures, tables["segment_styles"]
        )
    facts, segments, regions = load_required_datasets(
        store, CENSUS_2011.dataset, model.SEGMENTATION_DATASET, "region_lookup"
    )
    areas = segments.dropna(subset="cluster").join(
        select_residents(Measures.from_wide(facts, ["geo_id"])), "geo_id"
    )
    return targeting.reach_by_region(areas, regions)


def sector_targeting(
    spark: SparkSession,
    input_dir: str,
    *,
    n_sectors: int = 20,
    saved_dir: str | None = None,
) -> DataFrame:
    """Return, for each view, the postcode sectors whose residents are most likely to visit, based on segment mix.

    A view's sessions per resident are estimated for each segment from its catchments, then averaged over each sector's
    population regardless of the sector's location. Segments use deterministic initialisation, so the ranking is
    reproducible.
    """
    tables = InputTables(spark, input_dir, saved_dir)
    areas, (crosswalk, visits), area_sector_weights = run_concurrently(
        spark,
        lambda: materialise(
            model.fixed_segments(facts_from(tables)).select(
                "geo_id", "cluster", "residents"
            )
        ),
        lambda: _load_crosswalk_and_visits(tables, input_dir),
        lambda: sector_weights(tables),
    )
    view_mix = profiles.segment_mix(areas, crosswalk, visits)
    return targeting.top_sectors(
        areas, view_mix, area_sector_weights, model.N_SEGMENTS, n_sectors
    )


def similar_areas(
    spark: SparkSession,
    input_dir: str,
    *,
    n_similar: int = 10,
    recall: float = 0.97,
    n_trials: int = 1_000,
    saved_dir: str | None = None,
) -> DataFrame:
    """Find each area's approximate nearest neighbours by demographic features, regardless of location.

    The search depth is tuned to reach the target ``recall`` on a sample of ``n_trials`` areas.
    """
    _, vectors = features.standardise_rates(
        facts_from(InputTables(spark, input_dir, saved_dir))
    )
    matches = nearest_neighbours(vectors, n_similar, recall, n_trials)
    return matches.selectExpr(
        "geo_id", "position", "neighbour as similar_id", "distance"
    )


def census_components(
    spark: SparkSession,
    input_dir: str,
    *,
    n_components: int = 5,
    saved_dir: str | None = None,
) -> DataFrame:
    """Return each area's scores on the leading principal components of the standardised rates."""
    _, vectors = features.standardise_rates(
        facts_from(InputTables(spark, input_dir, saved_dir))
    )
    return principal_components(vectors, n_components)


def contiguous_zones(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Group adjacent small areas into contiguous zones that are older or younger than the national average."""
    tables = InputTables(spark, input_dir, saved_dir)
    facts = facts_from(tables, variables=zones.VARIABLES, every_area=False)
    return zones.age_zones(
        facts, neighbours(repartition_scan(small_areas(tables["area_boundaries"])))
    )


def _load_crosswalk_and_visits(
    tables: InputTables, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the crosswalk and each view's sessions by location, both materialised to use idle cores during a fit."""
    crosswalk, locations = crosswalk_from(tables)
    return crosswalk, materialise(
        with_location_ids(traffic_report(tables.spark, input_dir), locations)
    )
