"""Low-cost aggregates for screening large volumes of traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, isnull, xxhash64

from arealis.functions.dates import month_start
from arealis.plans.traffic.reports import (
    PLACE_COLUMNS,
    exclude_unknown_city,
    total_sessions,
)

REACH_RELATIVE_ERROR = 0.02
MIN_CITY_TRAFFIC_PERCENT = 1


def estimate_reach(sessions: DataFrame, views: DataFrame) -> DataFrame:
    """Return each view's exact ``sessions`` and a HyperLogLog estimate of its distinct place count."""
    # xxhash64 ignores null arguments, so hash each column's null flag as well.
    place_hash = xxhash64(*PLACE_COLUMNS, *(isnull(name) for name in PLACE_COLUMNS))
    view_stats = sessions.groupBy("view_id").agg(
        F.sum("sessions").alias("sessions"),
        approx_count_distinct(place_hash, REACH_RELATIVE_ERROR).alias("approx_rows"),
    )
    return views.select("view_id").join(view_stats, "view_id", "left").fillna(0)


def find_high_traffic_cities(sessions: DataFrame) -> DataFrame:
    """Return the cities that account for at least one percent of a month's sessions.

    Each task shuffles one partial sum per month and city, roughly the size of a frequent-items sketch,
    so the exact result costs no more than an approximation.
    """
    city_sessions = exclude_unknown_city(sessions).withColumn(
        "month_start", month_start("session_date")
    )
    city_totals = total_sessions(city_sessions, "month_start", "city")
    month_totals = total_sessions(city_totals, "month_start").withColumnRenamed(
        "sessions", "month_sessions"
    )
    is_high_traffic = f"month_sessions > 0 and 100 * sessions >= {MIN_CITY_TRAFFIC_PERCENT} * month_sessions"
    return city_totals.join(month_totals, "month_start").where(is_high_traffic)
