"""Contiguous zones of demographically similar areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from arealis.operators.components import connected_components
from arealis.operators.joins import join_null_safe
from arealis.operators.measures import Measures
from arealis.plans.census.dictionary import RESIDENTS_VARIABLE
from arealis.runtime import materialise_with_metrics

VARIABLES = (RESIDENTS_VARIABLE, "age_65_plus")


def age_zones(facts: Measures, neighbours: DataFrame) -> DataFrame:
    """Flag areas as ``older`` if their 65+ share is at least the national rate, and group them into zones.

    A zone is a connected component of adjacent areas with the same flag. Its ``zone_id`` is its lowest area code.
    """
    areas = (
        facts.select(VARIABLES).complete().wide().toDF("geo_id", "residents", "n_older")
    )
    areas, metrics = materialise_with_metrics(
        areas.where("residents > 0"), rate=expr("sum(n_older) / sum(residents)")
    )
    areas = areas.withColumn(
        "older", expr("n_older / residents") >= lit(metrics["rate"]).cast("double")
    )

    edges = neighbours.selectExpr("geo_id as node", "neighbour_id as other")
    edges = edges.join(areas.selectExpr("geo_id as node", "older"), "node")
    edges = edges.join(
        areas.selectExpr("geo_id as other", "older"), ["other", "older"], "left_semi"
    )
    members = areas.join(
        connected_components(edges).withColumnRenamed("node", "geo_id"),
        "geo_id",
        "left",
    )
    members = members.withColumn("component", coalesce("component", "geo_id"))
    zones = members.groupBy("component").agg(
        F.min("geo_id").alias("zone_id"),
        count("*").alias("n_areas"),
        F.sum("residents").alias("zone_residents"),
    )
    areas_with_zones = join_null_safe(members, zones, ["component"])
    return areas_with_zones.select(
        "geo_id", "older", "zone_id", "n_areas", "zone_residents"
    )
