"""Entry points for web traffic. Unless one says otherwise, it covers the United Kingdom in 2021 and 2022."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from arealis.functions.dates import month_start
from arealis.operators.similar_sets import similar_sets
from arealis.operators.spatial.containment import join_within
from arealis.operators.spatial.layers import to_degrees
from arealis.operators.spatial.pieces import index_rings
from arealis.plans.boundaries.layers import select_layer
from arealis.plans.boundaries.relations import assign_regions
from arealis.plans.traffic import (
    deliveries,
    demographics,
    experiments,
    locations,
    reports,
    screening,
)
from arealis.plans.traffic.experiments import WeekRange
from arealis.plans.traffic.reports import (
    COUNTRY,
    END,
    COUNTRY_FILTER,
    MIN_PANEL_ROWS,
    PLACE_COLUMNS,
    START,
    filter_sessions,
)
from arealis.runtime import run_concurrently, materialise, repartition_scan
from arealis.sources.session_archive import SessionArchive
from arealis.sources.store import DatasetStore
from arealis.sources.tables import InputTables


def traffic_report(
    spark: SparkSession,
    input_dir: str,
    *,
    start: str = START,
    end: str = END,
    dimensions: Sequence[str] = PLACE_COLUMNS,
    where: Mapping[str, Any] = COUNTRY_FILTER,
    archive_dir: str | None = None,
) -> DataFrame:
    """Aggregate sessions by the given dimensions for each view in ``web_views``, with date and equality filters.

    If ``archive_dir`` is set, read only the relevant months from that monthly archive, creating it if needed.
    """
    tables = InputTables(spark, input_dir)
    sessions = (
        SessionArchive.open(tables, archive_dir).read((start, end))
        if archive_dir
        else tables["web_sessions"]
    )
    return reports.report(
        filter_sessions(sessions, start, end, where),
        tables["web_views"],
        ["view_id", *dimensions],
    )


def view_report_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each view's per-place report as one nested row and return the saved dataset."""
    nested_reports = reports.nest_reports(
        traffic_report(spark, input_dir), InputTables(spark, input_dir)["web_views"]
    )
    return DatasetStore(spark, output_dir).save("view_report_snapshot", nested_reports)


def snapshot_report_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the saved snapshot into rows with each view's account and website, creating it first if it is missing."""
    store = DatasetStore(spark, output_dir)
    if not store.exists("view_report_snapshot"):
        view_report_snapshot(spark, input_dir, store.root)
    return reports.unnest_reports(store.load("view_report_snapshot"))


def view_location_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each view's places by sessions and compute their shares of the view's traffic."""
    ranked = reports.rank_places(traffic_report(spark, input_dir))
    return ranked.select("view_id", "position", *PLACE_COLUMNS, "sessions", "share")


def benchmark_views(
    spark: SparkSession, input_dir: str, *, min_rows: int = MIN_PANEL_ROWS
) -> DataFrame:
    """Select the benchmark panel: each website's top view by sessions, if it reports at least ``min_rows`` places."""
    return reports.select_panel(
        traffic_report(spark, input_dir),
        InputTables(spark, input_dir)["web_views"],
        min_rows,
    )


def traffic_benchmark(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_rows: int = MIN_PANEL_ROWS,
) -> DataFrame:
    """Compute and save the mean share of a website's sessions per coordinate. The output must not already exist.

    The reports of all views are saved first so that the panel selection can be audited.
    """
    store = DatasetStore(spark, output_dir)
    store.require_absent("traffic_benchmark")
    snapshot = store.save("view_reports", traffic_report(spark, input_dir))
    benchmark_shares = reports.benchmark(
        snapshot, InputTables(spark, input_dir)["web_views"], min_rows
    )
    return store.save("traffic_benchmark", benchmark_shares, replace=False)


def view_benchmark_index(
    spark: SparkSession, input_dir: str, *, min_rows: int = MIN_PANEL_ROWS
) -> DataFrame:
    """Index each view's traffic share per coordinate against the benchmark panel. Above 100 means a higher share."""
    report = materialise(traffic_report(spark, input_dir))
    benchmark_shares = reports.benchmark(
        report, InputTables(spark, input_dir)["web_views"], min_rows
    )
    return reports.index_against_benchmark(report, benchmark_shares)


def traffic_locations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: str = START,
    end: str = END,
    country: str = COUNTRY,
    view_name: str | None = locations.DEFAULT_VIEW_NAME,
) -> DataFrame:
    """Assign IDs to and save the distinct geolocated cities of the views named ``view_name`` (all views if ``None``)."""
    locations_df = locations.load_locations(
        InputTables(spark, input_dir),
        locations.TrafficFilter(start, end, country, view_name),
    )
    return DatasetStore(spark, output_dir).save(
        "traffic_locations", locations_df.select("location_id", *PLACE_COLUMNS)
    )


def locations_in_areas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Spatially join each boundary to the traffic locations it contains. A boundary with no matches keeps one row."""
    tables = InputTables(spark, input_dir)
    boundaries = tables["area_boundaries"]
    points, boundary_index = run_concurrently(
        spark,
        lambda: locations.location_points(locations.load_locations(tables)),
        lambda: index_rings(
            to_degrees(repartition_scan(boundaries.select("geo_code", "geom")))
        ),
    )
    matches = join_within(points, boundary_index, "inner").drop("point")
    return boundaries.select("geo_code", "layer").join(matches, "geo_code", "left")


def traffic_by_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each view's monthly sessions by television region, over all dates, to evaluate regional advertising."""
    tables = InputTables(spark, input_dir)
    region_index = index_rings(tables["tv_regions"].select("region_id", "geom"))
    sessions = reports.filter_home_country(tables["web_sessions"]).withColumn(
        "month_start", month_start("session_date")
    )
    return locations.sessions_by_zone(sessions, region_index, "view_id", "month_start")


def matched_markets(
    spark: SparkSession,
    input_dir: str,
    *,
    start: str = "2021-01-04",
    n_weeks: int = 103,
    n_controls: int = 3,
) -> DataFrame:
    """Select each district's controls for an advertising test: the districts with the most correlated weekly traffic.

    A control shares no television region with the district (assigned by centroid), so it would not be exposed to the
    advertising. Traffic covers all views for ``n_weeks`` weeks from ``start``.
    """
    tables = InputTables(spark, input_dir)
    weeks = WeekRange.starting(start, n_weeks)
    districts = to_degrees(
        repartition_scan(
            select_layer(tables["area_boundaries"], "lad").selectExpr(
                "geo_id as ladcd", "geom"
            )
        )
    )
    sessions = filter_sessions(
        tables["web_sessions"], start, str(weeks.end)
    ).withColumn("week", weeks.number())
    weekly_sessions, regions = run_concurrently(
        spark,
        lambda: locations.sessions_by_zone(
            sessions, index_rings(districts), "week"
        ).dropna(subset="ladcd"),
        lambda: assign_regions(
            districts, tables["tv_regions"].select("region_id", "geom")
        ),
    )
    return experiments.match_markets(
        weekly_sessions, regions, "ladcd", n_weeks, n_controls
    )


def regional_campaign_lift(
    spark: SparkSession,
    input_dir: str,
    *,
    archive_dir: str | None = None,
    base_start: str = "2021-10-04",
    base_weeks: int = 52,
    campaign_start: str | None = None,
    campaign_weeks: int = 4,
) -> DataFrame:
    """Estimate a campaign's incremental sessions per view and television region, with their standard error.

    By default the campaign starts right after the baseline. Traffic that matches no region or several is excluded.
    Only the baseline and campaign weeks are read from the monthly archive in ``archive_dir``, which is created if needed.
    """
    tables = InputTables(spark, input_dir)
    baseline = WeekRange.starting(base_start, base_weeks)
    campaign = WeekRange.starting(
        campaign_start or baseline.end + timedelta(days=1), campaign_weeks
    )
    week_index = experiments.experiment_week_index(baseline, campaign)
    archive, region_index = run_concurrently(
        spark,
        lambda: SessionArchive.open(tables, archive_dir),
        lambda: index_rings(tables["tv_regions"].select("region_id", "geom")),
    )
    sessions = reports.filter_home_country(
        archive.read((baseline.start, baseline.end), (campaign.start, campaign.end))
    )
    weekly_sessions = locations.sessions_by_zone(
        sessions.withColumn("week", week_index),
        region_index,
        "view_id",
        "week",
        exclusive=True,
    )
    return experiments.campaign_lift(
        weekly_sessions.dropna(subset="region_id"), base_weeks, campaign_weeks
    )


def city_demographics(
    spark: SparkSession,
    input_dir: str,
    *,
    view_id: int | None = None,
    city: str | None = None,
    start: str = START,
    end: str = END,
) -> DataFrame:
    """Aggregate sessions by view, city, age bracket and gender for all countries, optionally for one view or city."""
    sessions = filter_sessions(
        InputTables(spark, input_dir)["web_sessions"],
        start,
        end,
        {"view_id": view_id, "city": city},
    )
    return demographics.city_breakdown(sessions)


def city_demographic_shares(
    spark: SparkSession,
    input_dir: str,
    *,
    view_id: int | None = None,
    start: str = START,
    end: str = END,
    n_cities: int = demographics.CITIES_PER_VIEW,
    by_sessions: bool = False,
) -> DataFrame:
    """Return each age and gender group's share of city sessions for the top ``n_cities`` of every view, or of one view.

    Cities are ranked by name, or by session count if ``by_sessions`` is set.
    """
    sessions = filter_sessions(
        InputTables(spark, input_dir)["web_sessions"],
        start,
        end,
        {**COUNTRY_FILTER, "view_id": view_id},
    )
    return demographics.city_shares(sessions, n_cities, by_sessions)


def city_audience_index(
    spark: SparkSession, input_dir: str, *, min_rows: int = MIN_PANEL_ROWS
) -> DataFrame:
    """Rank all of each view's cities and index their age and gender distribution against the benchmark panel's.

    An ``audience_index`` of 100 equals the panel's share in that city. It is null if the panel has no sessions for
    that group there.
    """
    tables = InputTables(spark, input_dir)
    panel = benchmark_views(spark, input_dir, min_rows=min_rows)
    return demographics.audience_index(
        filter_sessions(tables["web_sessions"]), tables["web_views"], panel
    )


def demographic_raking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each city's full age and gender breakdown by raking to city totals and the national distribution."""
    return demographics.rake_breakdown(
        filter_sessions(InputTables(spark, input_dir)["web_sessions"])
    )


def overlapping_views(
    spark: SparkSession, input_dir: str, *, min_jaccard: float = 0.5
) -> DataFrame:
    """Find all view pairs with Jaccard-similar city sets: comparable peers, or duplicates that would be double-counted."""
    tables = InputTables(spark, input_dir)
    sessions = reports.exclude_unknown_city(filter_sessions(tables["web_sessions"]))
    view_cities = reports.report(sessions, tables["web_views"], ["view_id", "city"])
    return similar_sets(view_cities, "view_id", "city", min_jaccard).withColumnRenamed(
        "other", "other_view_id"
    )


def approx_view_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each view's distinct place count, for screening views against the panel threshold."""
    tables = InputTables(spark, input_dir)
    return screening.estimate_reach(
        filter_sessions(tables["web_sessions"]), tables["web_views"]
    )


def approx_busy_cities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each month's high-traffic cities, over all dates."""
    high_traffic_cities = screening.find_high_traffic_cities(
        reports.filter_home_country(InputTables(spark, input_dir)["web_sessions"])
    )
    return high_traffic_cities.withColumnRenamed("sessions", "approx_sessions")


def traffic_totals_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all exports into the stored monthly totals in quarterly batches, skipping unchanged quarters."""
    store = DatasetStore(spark, output_dir)
    totals = deliveries.monthly_totals(
        deliveries.with_quarter(InputTables(spark, input_dir)["web_sessions"]),
        "quarter",
    )
    for quarter, batch in deliveries.split_by_quarter(totals):
        deliveries.upsert_totals(store, quarter.isoformat(), batch)
    schema_template = totals.drop("quarter")
    return store.load_alongside(
        deliveries.MONTHLY_TOTALS_DATASET, schema_template
    ).select(schema_template.columns)


def location_ids_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each quarter's new locations to the stored list, keeping existing location IDs stable."""
    tables = InputTables(spark, input_dir)
    store = DatasetStore(spark, output_dir)
    sessions = deliveries.with_quarter(filter_sessions(tables["web_sessions"]))
    places = reports.report(
        sessions,
        locations.filter_views_by_name(tables["web_views"]),
        ["quarter", *PLACE_COLUMNS],
    ).drop("sessions")
    for quarter, batch in deliveries.split_by_quarter(reports.located_places(places)):
        deliveries.append_new_locations(store, quarter, batch)
    schema_template = places.selectExpr(
        "bigint(null) as location_id", *PLACE_COLUMNS, "quarter as added_in"
    )
    return store.load_alongside(deliveries.LOCATION_LIST_DATASET, schema_template)
