"""Population totals by region, search radius and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide, when

from arealis.functions.aggregates import strict_sum
from arealis.functions.codes import country
from arealis.operators.measures import Measures, apportion
from arealis.operators.spatial.proximity import join_within_radius
from arealis.plans.census.dictionary import RESIDENTS_VARIABLE
from arealis.plans.census.facts import select_residents

# Coverage thresholds: an area counts as unassigned below LOST_BELOW and fully assigned at or above WHOLE_FROM.
LOST_BELOW, WHOLE_FROM = 0.01, 0.99


def region_totals(facts: Measures, region_lookup: DataFrame) -> DataFrame:
    """Return each region's totals and per-resident ``rate``. Unmatched areas are grouped under a null region."""
    area_regions = facts.rows.select("geo_id").join(region_lookup, "geo_id", "left")
    totals = apportion(facts, area_regions, ["region_id", "region_name"])
    residents = F.max(when(col("name") == RESIDENTS_VARIABLE, col("value"))).over(
        Window.partitionBy("region_id")
    )
    totals_with_rate = totals.withColumn("rate", try_divide("value", residents))
    return totals_with_rate.selectExpr(
        "region_id", "region_name", "name", "n_sources as n_areas", "value", "rate"
    )


def residents_near(
    locations: DataFrame, areas: DataFrame, radius_m: float
) -> DataFrame:
    """For each location, count the areas whose ``point`` is within ``radius_m`` and sum their ``residents``.

    Both sides are reduced to distinct points before the join, so that duplicate coordinates do not cause fan-out.
    """
    area_points = areas.groupBy("point").agg(
        count("*").alias("n_areas"), strict_sum("residents").alias("residents")
    )
    centres = locations.select("point").distinct().withColumn("centre", col("point"))
    totals = (
        join_within_radius(area_points, centres, radius_m)
        .groupBy(col("centre").alias("point"))
        .agg(
            F.sum("n_areas").alias("n_areas"),
            strict_sum("residents").alias("residents"),
        )
    )
    zero_filled_cols = {
        "n_areas": expr("coalesce(n_areas, 0)"),
        "residents": expr("if(n_areas is null, 0D, residents)"),
    }
    return (
        locations.join(totals, "point", "left")
        .withColumns(zero_filled_cols)
        .drop("point")
    )


def reconcile_population(facts: Measures, crosswalk: DataFrame) -> DataFrame:
    """Compare each country's total areas and ``residents`` with those that the crosswalk assigns to a zone."""
    coverage = crosswalk.groupBy("geo_id").agg(F.sum("area_pct").alias("cover"))
    areas = (
        select_residents(facts)
        .dropna()
        .join(coverage, "geo_id", "left")
        .fillna({"cover": 0.0})
    )
    return areas.groupBy(country("geo_id").alias("country")).agg(
        count("*").alias("n_areas"),
        expr(f"count_if(cover < {LOST_BELOW}) as n_lost"),
        expr(f"count_if(cover >= {LOST_BELOW} and cover < {WHOLE_FROM}) as n_partial"),
        F.sum("residents").alias("residents"),
        expr("sum(residents * cover) as assigned"),
    )
