"""Per-view session aggregates, benchmark panel selection and the traffic benchmark."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline_outer,
    lit,
    sort_array,
    struct,
    try_divide,
)

from arealis.functions.geometry import has_valid_coordinates
from arealis.functions.text import parse_number
from arealis.operators.joins import first_per_group, join_null_safe, with_group_share
from arealis.operators.ranking import number_rows
from arealis.runtime import evaluate_once, estimate_scan_bytes

START, END = "2021-01-01", "2022-12-31"
COUNTRY = "United Kingdom"
COUNTRY_FILTER = MappingProxyType({"country": COUNTRY})
UNKNOWN_CITY = "(not set)"
MIN_PANEL_ROWS = 800
# Broadcast threshold for view IDs, in compressed bytes. Even at one bit per ID, this is only about eight million IDs.
MAX_BROADCAST_VIEW_BYTES = 1 << 20

# The composite key of a place: these three string columns, exactly as exported.
PLACE_COLUMNS = ("city", "latitude", "longitude")
_COORDINATE_COLUMNS = PLACE_COLUMNS[1:]


def filter_sessions(
    sessions: DataFrame,
    start: str | None = START,
    end: str | None = END,
    where: Mapping[str, Any] = COUNTRY_FILTER,
) -> DataFrame:
    """Filter sessions by an inclusive date range and column equality conditions. ``None`` disables a condition."""
    if start is not None:
        sessions = sessions.where(col("session_date") >= lit(start).cast("date"))
    if end is not None:
        sessions = sessions.where(col("session_date") <= lit(end).cast("date"))
    for column, value in where.items():
        if value is not None:
            sessions = sessions.where(col(column) == value)
    return sessions


def filter_home_country(sessions: DataFrame) -> DataFrame:
    """Filter sessions to ``COUNTRY``, with no date filter."""
    return filter_sessions(sessions, None, None)


def exclude_unknown_city(sessions: DataFrame) -> DataFrame:
    return sessions.where(col("city") != UNKNOWN_CITY)


def total_sessions(sessions: DataFrame, *keys: str) -> DataFrame:
    return sessions.groupBy(*keys).agg(F.sum("sessions").alias("sessions"))


def report(
    sessions: DataFrame,
    views: DataFrame,
    keys: Sequence[str] = ("view_id", *PLACE_COLUMNS),
) -> DataFrame:
    """Sum the sessions of the given views by ``keys``.

    A small views table is broadcast to filter the scan. A large one is joined only after sessions are pre-aggregated
    per view, so the raw rows of a skewed view are never shuffled.
    """
    views = views.select("view_id")
    if estimate_scan_bytes(views) <= MAX_BROADCAST_VIEW_BYTES:
        return total_sessions(
            sessions.join(broadcast(views), "view_id", "left_semi"), *keys
        )
    view_totals = total_sessions(sessions, *dict.fromkeys(["view_id", *keys]))
    view_totals = join_null_safe(view_totals, views, ["view_id"], "left_semi")
    return (
        view_totals.select(*keys, "sessions")
        if "view_id" in keys
        else total_sessions(view_totals, *keys)
    )


def with_numeric_coordinates(places: DataFrame) -> DataFrame:
    numeric_coords = evaluate_once(
        struct(*(parse_number(name).alias(name) for name in _COORDINATE_COLUMNS))
    )
    parsed = places.withColumn("numbers", numeric_coords)
    return parsed.selectExpr(
        [
            f"numbers.{name}" if name in _COORDINATE_COLUMNS else name
            for name in places.columns
        ]
    )


def located_places(places: DataFrame) -> DataFrame:
    """Keep geolocated rows: those where at least one coordinate string parses to a non-zero number."""
    is_located = evaluate_once(
        has_valid_coordinates(*map(parse_number, _COORDINATE_COLUMNS))
    )
    return places.withColumn("located", is_located).where("located").drop("located")


def nest_reports(report_rows: DataFrame, views: DataFrame) -> DataFrame:
    """Return one row per view with its ``report`` as a sorted array, plus its ``n_rows`` and total ``sessions``."""
    sorted_places = sort_array(collect_list(struct(*PLACE_COLUMNS, "sessions")))
    nested_reports = report_rows.groupBy("view_id").agg(sorted_places.alias("report"))
    view_reports = views.select(
        "view_id", "account_id", "account_name", "website_url"
    ).join(nested_reports, "view_id", "left")
    return view_reports.withColumn("report", coalesce("report", array())).selectExpr(
        "*",
        "bigint(size(report)) as n_rows",
        "aggregate(report.sessions, 0L, (total, n) -> total + n) as sessions",
    )


def unnest_reports(nested_reports: DataFrame) -> DataFrame:
    """Flatten the output of :func:`nest_reports`. A view with an empty report keeps one row, with null ``sessions``."""
    return nested_reports.select(
        "account_id", "account_name", "website_url", "view_id", inline_outer("report")
    )


def rank_places(report_rows: DataFrame) -> DataFrame:
    """Add each place's ``position`` in its view, by descending sessions, and its ``share`` of the view's sessions."""
    sort_order = [desc("sessions"), *map(asc_nulls_last, PLACE_COLUMNS)]
    return with_group_share(
        number_rows(report_rows, sort_order, "position", ["view_id"]),
        "sessions",
        ["view_id"],
        "share",
    )


def select_panel(
    report_rows: DataFrame, views: DataFrame, min_rows: int = MIN_PANEL_ROWS
) -> DataFrame:
    """Select each website's top view by sessions if it has at least ``min_rows`` places, with no fallback view."""
    sizes = report_rows.groupBy("view_id").agg(
        F.sum("sessions").alias("sessions"), count("*").alias("n_rows")
    )
    return top_view_per_website(sizes, views, min_rows)


def top_view_per_website(
    sizes: DataFrame, views: DataFrame, min_rows: int
) -> DataFrame:
    """Select the same views as :func:`select_panel` from pre-aggregated ``sessions`` and ``n_rows`` per view."""
    candidates = (
        views.select("view_id", "website_url")
        .join(sizes, "view_id", "left")
        .fillna(0, ["sessions", "n_rows"])
    )
    top_views = first_per_group(
        candidates, ["website_url"], [-col("sessions"), "view_id"]
    )
    return top_views.where(col("n_rows") >= min_rows)


def benchmark(
    report_rows: DataFrame, views: DataFrame, min_rows: int = MIN_PANEL_ROWS
) -> DataFrame:
    """Compute the mean share of sessions per coordinate across the panel views. ``report_rows`` is scanned twice.

    Shares are computed before rows without valid coordinates are dropped, and a view with no row at a coordinate is
    excluded from that mean rather than counted as zero, so the result may not sum to 1.
    """
    panel = select_panel(report_rows, views, min_rows).selectExpr(
        "view_id", "sessions as view_sessions"
    )
    shares = report_rows.join(panel, "view_id").withColumn(
        "share", try_divide("sessions", "view_sessions")
    )
    mean_shares = (
        with_numeric_coordinates(shares)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(avg("share").alias("sessions_pct"))
    )
    return mean_shares.where(has_valid_coordinates(*map(col, _COORDINATE_COLUMNS)))


def index_against_benchmark(
    report_rows: DataFrame, benchmark_shares: DataFrame
) -> DataFrame:
    """Return each view's share of sessions at each benchmark coordinate, also as a percentage of the benchmark share."""
    shares = with_group_share(
        with_numeric_coordinates(report_rows), "sessions", ["view_id"], "share"
    )
    shares = shares.groupBy("view_id", "latitude", "longitude").agg(
        F.sum("share").alias("share")
    )
    joined = shares.join(benchmark_shares, ["latitude", "longitude"]).select(
        *shares.columns, "sessions_pct"
    )
    return joined.withColumn(
        "benchmark_index", expr("try_divide(100 * share, sessions_pct)")
    )
