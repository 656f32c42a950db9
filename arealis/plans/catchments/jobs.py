"""Job entry points for catchments and for census estimates on zones other than small areas."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arealis.functions import geometry
from arealis.operators.measures import Measures, apportion
from arealis.operators.spatial.layers import (
    StoredPoints,
    centroids,
    repair_geometries,
    to_degrees,
)
from arealis.operators.spatial.voronoi import voronoi_cells
from arealis.plans.boundaries.layers import small_areas
from arealis.plans.boundaries.relations import load_regions
from arealis.plans.catchments import audience, population, refresh, weights
from arealis.plans.catchments.drawing import CATCHMENT_KEYS, Catchments
from arealis.plans.census.dictionary import RESIDENTS_VARIABLE
from arealis.plans.census.facts import (
    CENSUS_2011,
    CENSUS_2021,
    Edition,
    facts_from,
    passes_validation,
    select_residents,
    save_if_valid,
)
from arealis.plans.postcodes.positions import load_nearest_locations
from arealis.plans.traffic.jobs import traffic_report
from arealis.plans.traffic.locations import (
    DEFAULT_VIEW_NAME,
    TrafficFilter,
    location_points,
    load_locations,
    distinct_sites,
)
from arealis.plans.traffic.reports import COUNTRY, END, START
from arealis.runtime import run_concurrently, repartition_scan
from arealis.sources.store import DatasetStore
from arealis.sources.tables import InputTables

logger = logging.getLogger(__name__)


def location_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one Voronoi cell per distinct traffic location point. The cells tile a padded bounding box of the points."""
    sites = StoredPoints(
        distinct_sites(load_locations(InputTables(spark, input_dir))).drop("city")
    )
    cells = repair_geometries(
        voronoi_cells(
            sites,
            sites.extent and sites.extent.widened(sites.extent.longer_side or 1.0),
        )
    )
    cells = cells.withColumns(
        {"areas": geometry.polygon_areas(), "wkt": geometry.polygon_wkt("get(geom, 0)")}
    )
    return cells.selectExpr(
        "site_id",
        "point.x as longitude",
        "point.y as latitude",
        "n_locations",
        "get(areas, 0) as area_deg2",
        "wkt",
    )


def traffic_catchments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: str = START,
    end: str = END,
    country: str = COUNTRY,
    view_name: str | None = DEFAULT_VIEW_NAME,
) -> DataFrame:
    """Build and save the Voronoi cells of the traffic locations, clipped to the coastline and then labelled by location."""
    layer = Catchments.draw(
        InputTables(spark, input_dir), TrafficFilter(start, end, country, view_name)
    ).layer()
    saved_layer = DatasetStore(spark, output_dir).save("traffic_catchments", layer)
    return saved_layer.withColumn("wkt", geometry.multipolygon_wkt()).drop("geom")


def area_crosswalk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: str = START,
    end: str = END,
    country: str = COUNTRY,
    view_name: str | None = DEFAULT_VIEW_NAME,
) -> DataFrame:
    """Save each small area's share in each catchment, used as weights to apportion census counts to catchments.

    The locations referenced by the crosswalk's IDs are saved alongside it.
    """
    store = DatasetStore(spark, output_dir)
    crosswalk, locations = weights.crosswalk_from(
        InputTables(spark, input_dir), TrafficFilter(start, end, country, view_name)
    )
    crosswalk = store.save("area_crosswalk", crosswalk)
    store.save(weights.CROSSWALK_LOCATIONS, locations)
    return crosswalk


def catchment_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: str = START,
    end: str = END,
    country: str = COUNTRY,
    view_name: str | None = DEFAULT_VIEW_NAME,
    saved_dir: str | None = None,
) -> DataFrame:
    """Estimate every 2011 census variable per catchment by area weighting, saving the result if the census is complete."""
    tables = InputTables(spark, input_dir, saved_dir)
    traffic_filter = TrafficFilter(start, end, country, view_name)
    estimates = _estimate_and_save(
        tables,
        traffic_filter,
        CENSUS_2011,
        DatasetStore(spark, output_dir),
        "catchment_facts",
    )
    return estimates.drop("n_missing")


def catchment_facts_2021(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: str = START,
    end: str = END,
    country: str = COUNTRY,
    view_name: str | None = DEFAULT_VIEW_NAME,
    saved_dir: str | None = None,
) -> DataFrame:
    """Like ``catchment_facts``, for 2021. Adds ``n_missing``, the number of areas whose missing count makes an estimate null."""
    tables = InputTables(spark, input_dir, saved_dir)
    traffic_filter = TrafficFilter(start, end, country, view_name)
    return _estimate_and_save(
        tables,
        traffic_filter,
        CENSUS_2021,
        DatasetStore(spark, output_dir),
        "catchment_facts_2021",
    )


def catchment_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    saved_dir: str | None = None,
    start: str = "2023-01-01",
    end: str = "2023-12-31",
    country: str = COUNTRY,
    view_name: str | None = None,
) -> DataFrame:
    """Rebuild the catchments for a new traffic filter and compare each location's old and new ID, area and residents.

    ``saved_dir`` contains the previous build, as saved by ``full_rebuild``; if omitted, a baseline is first built in a
    scratch directory. The refresh itself reads no census source files and leaves residents null if no census facts were
    saved. The new build is written to the ``refreshed`` subdirectory of ``output_dir``, so the previous build is
    preserved even when ``output_dir`` equals ``saved_dir``.
    """
    tables = InputTables(spark, input_dir)
    old_store = DatasetStore(spark, saved_dir)
    new_store = DatasetStore(spark, f"{DatasetStore(spark, output_dir).root}/refreshed")
    if new_store.root == old_store.root:
        raise ValueError(f"the new build would replace the old one in {old_store.root}")
    if saved_dir is None:
        facts, _ = run_concurrently(
            spark,
            lambda: facts_from(tables),
            lambda: refresh.save_catchments(tables, old_store, TrafficFilter()),
        )
        if save_if_valid(old_store, facts, CENSUS_2011):
            refresh.save_estimates(old_store, facts)

    old_summary = refresh.summarise_build(
        old_store, has_facts := old_store.exists(CENSUS_2011.dataset)
    )
    refresh.save_catchments(
        tables, new_store, TrafficFilter(start, end, country, view_name)
    )
    if has_facts:
        refresh.save_estimates(
            new_store,
            Measures.from_wide(old_store.load(CENSUS_2011.dataset), ["geo_id"]),
        )
    return refresh.compare_builds(
        old_summary, refresh.summarise_build(new_store, has_facts)
    )


def catchment_residents_all_land(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Estimate catchment residents with all land assigned to its nearest location, even across water."""
    tables = InputTables(spark, input_dir, saved_dir)
    facts, crosswalk = run_concurrently(
        spark,
        lambda: facts_from(tables, variables=[RESIDENTS_VARIABLE]),
        lambda: weights.all_land_weights(tables),
    )
    return apportion(facts, crosswalk, CATCHMENT_KEYS, "area_pct").selectExpr(
        *CATCHMENT_KEYS, "value as residents"
    )


def apportionment_balance(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Report, per country, the residents assigned to catchments and the number of fully or partly unassigned areas."""
    facts, crosswalk, _ = _load_catchment_inputs(
        InputTables(spark, input_dir, saved_dir), [RESIDENTS_VARIABLE], every_area=False
    )
    return population.reconcile_population(facts, crosswalk)


def sector_facts(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Estimate every 2011 census variable per postcode sector by area weighting."""
    tables = InputTables(spark, input_dir, saved_dir)
    facts, crosswalk = run_concurrently(
        spark, lambda: facts_from(tables), lambda: weights.sector_weights(tables)
    )
    return apportion(facts, crosswalk, ["post_sector"], "area_pct").select(
        "post_sector", "name", "value"
    )


def postcode_weighted_facts(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Estimate every 2011 census variable per traffic location, weighting by postcodes so uninhabited land has no weight."""
    tables = InputTables(spark, input_dir, saved_dir)
    facts, crosswalk = run_concurrently(
        spark,
        lambda: facts_from(tables),
        lambda: weights.postcode_weights(
            load_nearest_locations(tables), tables["postcode_directory"]
        ),
    )
    return apportion(facts, crosswalk, ["location_id"], "postcode_pct").select(
        "location_id", "name", "value"
    )


def grid_population(
    spark: SparkSession,
    input_dir: str,
    *,
    width: int = 1000,
    saved_dir: str | None = None,
) -> DataFrame:
    """Estimate residents per grid square, assuming uniform population density within each small area."""
    tables = InputTables(spark, input_dir, saved_dir)
    areas = repartition_scan(small_areas(tables["area_boundaries"]))
    facts, crosswalk = run_concurrently(
        spark,
        lambda: facts_from(tables, variables=[RESIDENTS_VARIABLE], every_area=False),
        lambda: weights.square_weights(areas, width),
    )
    populated_facts = Measures(
        facts.rows.where(facts.value(RESIDENTS_VARIABLE) > 0), facts.names
    )
    grid_estimates = apportion(
        populated_facts, crosswalk, ["easting", "northing"], "area_pct"
    )
    return grid_estimates.selectExpr("easting", "northing", "value as residents")


def region_facts(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Return 2011 census totals and per-resident rates for each TV region."""
    tables = InputTables(spark, input_dir, saved_dir)
    return population.region_totals(
        *run_concurrently(
            spark, lambda: facts_from(tables), lambda: load_regions(tables)
        )
    )


def residents_within_radius(
    spark: SparkSession,
    input_dir: str,
    *,
    metres: float = 5000.0,
    saved_dir: str | None = None,
) -> DataFrame:
    """Sum residents by small-area centroid within ``metres`` of each location. Unlike catchments, the circles can overlap."""
    tables = InputTables(spark, input_dir, saved_dir)
    facts, area_centroids, locations = run_concurrently(
        spark,
        lambda: facts_from(tables, variables=[RESIDENTS_VARIABLE]),
        lambda: centroids(
            to_degrees(
                repartition_scan(
                    small_areas(tables["area_boundaries"]).drop("geo_name")
                )
            )
        ),
        lambda: location_points(load_locations(tables)),
    )
    return population.residents_near(
        locations, area_centroids.join(select_residents(facts), "geo_id"), metres
    )


def catchment_penetration(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Return sessions per thousand residents for each catchment."""
    return audience.compute_penetration(
        *_load_catchment_inputs(
            InputTables(spark, input_dir, saved_dir), [RESIDENTS_VARIABLE]
        )
    )


def traffic_by_area(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Apportion sessions from catchments to small areas in proportion to their residents."""
    tables = InputTables(spark, input_dir, saved_dir)
    return audience.sessions_by_area(
        *_load_catchment_inputs(tables, [RESIDENTS_VARIABLE], every_area=False)
    )


def view_audience_profile(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Profile each view's audience using session-weighted catchment census rates."""
    report = traffic_report(spark, input_dir)
    return audience.audience_profile(
        *_load_catchment_inputs(InputTables(spark, input_dir, saved_dir)), report
    )


def location_age_index(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Index the age distribution of each location's visitors against that of its adult residents; 100 is parity."""
    tables = InputTables(spark, input_dir, saved_dir)
    inputs = _load_catchment_inputs(tables, list(audience.BRACKET_VARIABLES.values()))
    return audience.age_index(*inputs, TrafficFilter().totals(tables, "age_bracket"))


def traffic_demand_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    saved_dir: str | None = None,
) -> DataFrame:
    """Predict each catchment's traffic from its demographics, then log and save the RMSE on held-out locations."""
    inputs = _load_catchment_inputs(
        InputTables(spark, input_dir, saved_dir),
        [RESIDENTS_VARIABLE, *audience.DEMAND_VARIABLES],
    )
    predictions = audience.predict_demand(*inputs)
    metrics = (
        DatasetStore(spark, output_dir)
        .save("traffic_demand_error", audience.holdout_rmse(predictions))
        .first()
    )
    logger.info(
        "root mean squared error on %d held-out locations: %s",
        metrics.n_held_out,
        metrics.rmse,
    )
    return predictions


def _load_catchment_inputs(
    tables: InputTables, variables: Sequence[str] | None = None, every_area: bool = True
) -> tuple[Measures, DataFrame, DataFrame]:
    facts, (crosswalk, locations) = run_concurrently(
        tables.spark,
        lambda: facts_from(tables, variables=variables, every_area=every_area),
        lambda: weights.crosswalk_from(tables),
    )
    return facts, crosswalk, locations


def _estimate_and_save(
    tables: InputTables,
    traffic_filter: TrafficFilter,
    edition: Edition,
    store: DatasetStore,
    dataset: str,
) -> DataFrame:
    def load_and_validate_facts() -> tuple[Measures, bool]:
        facts = facts_from(tables, edition)
        return facts, passes_validation(facts, dataset)

    (facts, is_valid), (crosswalk, _) = run_concurrently(
        tables.spark,
        load_and_validate_facts,
        lambda: weights.crosswalk_from(tables, traffic_filter),
    )
    estimates = apportion(facts, crosswalk, CATCHMENT_KEYS, "area_pct")
    if not is_valid:
        return estimates.select(*CATCHMENT_KEYS, "name", "value", "n_missing")
    saved_estimates = store.save(
        dataset, Measures.from_cells(estimates, CATCHMENT_KEYS, facts.names).wide()
    )
    return (
        Measures.from_wide(saved_estimates, CATCHMENT_KEYS)
        .long()
        .selectExpr("*", "0L as n_missing")
    )
