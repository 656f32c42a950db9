"""Web traffic locations: ID assignment, point geometries and aggregation by zone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    first,
    min_by,
    struct,
    when,
)

from arealis.functions.crs import WGS84_SRID
from arealis.operators.joins import join_null_safe
from arealis.operators.ranking import number_rows
from arealis.operators.spatial.box_join import BoxIndex
from arealis.operators.spatial.containment import join_within
from arealis.operators.spatial.layers import points_layer
from arealis.plans.traffic import reports
from arealis.plans.traffic.reports import PLACE_COLUMNS
from arealis.runtime import materialise
from arealis.sources.tables import InputTables

DEFAULT_VIEW_NAME = "All Web Site Data"

_COORDINATE_TEXT_COLUMNS = {"latitude": "latitude_text", "longitude": "longitude_text"}


def filter_views_by_name(
    views: DataFrame, name: str | None = DEFAULT_VIEW_NAME
) -> DataFrame:
    return views if name is None else views.where(col("view_name") == name)


@dataclass(frozen=True)
class TrafficFilter:
    """Filter for the traffic used to build locations. A ``view_name`` of ``None`` selects every view in ``web_views``."""

    start: str = reports.START
    end: str = reports.END
    country: str = reports.COUNTRY
    view_name: str | None = DEFAULT_VIEW_NAME

    def totals(self, tables: InputTables, *extra_keys: str) -> DataFrame:
        """Sum the matching sessions by place and ``extra_keys``."""
        sessions = reports.filter_sessions(
            tables["web_sessions"], self.start, self.end, {"country": self.country}
        )
        return reports.report(
            sessions,
            filter_views_by_name(tables["web_views"], self.view_name),
            [*PLACE_COLUMNS, *extra_keys],
        )


def assign_location_ids(places: DataFrame) -> DataFrame:
    return number_rows(
        places, [asc_nulls_last(name) for name in PLACE_COLUMNS], "location_id"
    )


def build_locations(places: DataFrame) -> DataFrame:
    """Filter distinct places to the geolocated ones, assign IDs, and return both numeric and string coordinates."""
    return _with_text_and_numeric_coordinates(
        assign_location_ids(reports.located_places(places))
    )


def load_locations(
    tables: InputTables, traffic_filter: TrafficFilter = TrafficFilter()
) -> DataFrame:
    """Return the locations of the filtered traffic, with their total ``sessions``."""
    return build_locations(traffic_filter.totals(tables))


def location_points(locations: DataFrame) -> DataFrame:
    """Return ``location_id``, ``city`` and ``point`` for the locations that have both coordinates."""
    complete_rows = locations.dropna(subset=["longitude", "latitude"])
    return points_layer(complete_rows, "longitude", "latitude", WGS84_SRID).select(
        "location_id", "city", "point"
    )


def distinct_sites(locations: DataFrame) -> DataFrame:
    """Deduplicate by ``point``, counting ``n_locations``. The lowest location ID supplies ``site_id`` and ``city``."""
    return (
        location_points(locations)
        .groupBy("point")
        .agg(
            F.min("location_id").alias("site_id"),
            min_by("city", "location_id").alias("city"),
            count("*").alias("n_locations"),
        )
    )


def with_location_ids(places: DataFrame, locations: DataFrame) -> DataFrame:
    """Replace the three place columns with ``location_id``, dropping rows that have no matching location."""
    id_lookup = locations.select(
        "location_id",
        "city",
        *(
            col(text_col).alias(name)
            for name, text_col in _COORDINATE_TEXT_COLUMNS.items()
        ),
    )
    return join_null_safe(places, id_lookup, PLACE_COLUMNS).drop(*PLACE_COLUMNS)


def sessions_by_zone(
    sessions: DataFrame, zone_index: BoxIndex, *keys: str, exclusive: bool = False
) -> DataFrame:
    """Sum sessions by ``keys`` and by each zone that contains their coordinates. Unmatched rows get a null zone.

    If ``exclusive`` is set, coordinates that fall in multiple zones are treated as unmatched.

    Only distinct coordinate strings are parsed and spatially joined. Sessions are pre-aggregated before joining to
    that lookup, so the raw rows of a skewed coordinate are never shuffled.
    """
    distinct_coords = reports.located_places(
        sessions.select(*_COORDINATE_TEXT_COLUMNS).distinct()
    )
    points = points_layer(
        _with_text_and_numeric_coordinates(distinct_coords),
        "longitude",
        "latitude",
        WGS84_SRID,
    )
    zone_lookup = join_within(points, zone_index, "inner")
    zone_lookup = zone_lookup.select(
        *(
            col(text_col).alias(name)
            for name, text_col in _COORDINATE_TEXT_COLUMNS.items()
        ),
        *zone_index.attributes,
    )
    if exclusive:
        unique_zone = when(
            count("*") == 1, first(struct(*zone_index.attributes))
        ).alias("zone")
        zone_lookup = (
            zone_lookup.groupBy(*_COORDINATE_TEXT_COLUMNS)
            .agg(unique_zone)
            .select(*_COORDINATE_TEXT_COLUMNS, "zone.*")
        )
    totals = reports.total_sessions(sessions, *keys, *_COORDINATE_TEXT_COLUMNS).join(
        materialise(zone_lookup), list(_COORDINATE_TEXT_COLUMNS), "left"
    )
    return reports.total_sessions(totals, *keys, *zone_index.attributes)


def _with_text_and_numeric_coordinates(places: DataFrame) -> DataFrame:
    return reports.with_numeric_coordinates(
        places.withColumns(
            {text_col: col(name) for name, text_col in _COORDINATE_TEXT_COLUMNS.items()}
        )
    )
