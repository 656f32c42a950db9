"""Segment summary statistics and the segment mix of website traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from arealis.plans.segments.features import Scaling, explode_variables
from arealis.runtime import materialise


def compute_segment_sizes(clustered: DataFrame) -> DataFrame:
    sizes = clustered.groupBy("cluster").agg(
        count("*").alias("n_areas"), F.sum("residents").alias("residents")
    )
    return sizes.selectExpr(
        "*", "residents / sum(residents) over () as share"
    )  # Small window: one row per segment


def describe_segments(clustered: DataFrame, scaling: Scaling) -> DataFrame:
    return (
        explode_variables(clustered, scaling)
        .groupBy("cluster", "name")
        .agg(
            count("*").alias("n_areas"),
            F.sum("residents").alias("residents"),
            avg("rate").alias("mean_rate"),
            avg("z").alias("mean_z"),
        )
    )


def segment_mix(
    clustered: DataFrame, crosswalk: DataFrame, visits: DataFrame
) -> DataFrame:
    """Apportion each view's ``sessions`` per location to segments by their share of that catchment's residents.

    Both windows have small partitions, with one row per segment.
    """
    by_location_segment = crosswalk.join(clustered, "geo_id").groupBy(
        "location_id", "cluster"
    )
    location_mix = by_location_segment.agg(
        expr("sum(residents * area_pct) as people")
    ).selectExpr(
        "location_id",
        "cluster",
        "people / sum(people) over (partition by location_id) as fraction",
    )
    segment_sessions = (
        visits.where("sessions > 0")
        .join(materialise(location_mix), "location_id")
        .groupBy("view_id", "cluster")
    )
    segment_sessions = segment_sessions.agg(
        expr("sum(sessions * fraction) as sessions")
    )
    return segment_sessions.selectExpr(
        "*", "sessions / sum(sessions) over (partition by view_id) as share"
    )
