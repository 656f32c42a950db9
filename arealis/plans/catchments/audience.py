"""Audience metrics that compare web traffic with catchment demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, try_divide

from arealis.operators.joins import with_group_share
from arealis.operators.measures import Measures, apportion, apportion_measures
from arealis.operators.vectors import fit_ridge
from arealis.plans.census.dictionary import RESIDENTS_VARIABLE
from arealis.plans.census.facts import select_residents
from arealis.plans.traffic.locations import with_location_ids
from arealis.runtime import (
    materialise_lookup,
    repartition_by_size,
    materialise,
    materialise_with_count,
)

# Maps each age bracket in the traffic exports to its census variable.
BRACKET_VARIABLES = {
    "18-24": "age_18_to_24",
    "25-34": "age_25_to_34",
    "35-44": "age_35_to_44",
    "45-54": "age_45_to_54",
    "55-64": "age_55_to_64",
    "65+": "age_65_plus",
}
DEMAND_VARIABLES = ("students", "degree", "age_65_plus", "no_car", "owned_outright")
DEMAND_PENALTY = 0.01
HOLDOUT_MODULUS = 5


def compute_penetration(
    facts: Measures, crosswalk: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute each location's sessions per thousand catchment residents as ``per_thousand``."""
    residents = apportion(
        facts.select([RESIDENTS_VARIABLE]), crosswalk, ["location_id"], "area_pct"
    )
    return locations.join(residents, "location_id", "left").selectExpr(
        "location_id",
        "city",
        "sessions",
        "value as residents",
        "try_divide(1000D * sessions, value) as per_thousand",
    )


def sessions_by_area(
    facts: Measures, crosswalk: DataFrame, locations: DataFrame
) -> DataFrame:
    """Apportion each location's sessions to the areas in its catchment, weighted by the residents each contributes."""
    weights = crosswalk.join(select_residents(facts).where("residents > 0"), "geo_id")
    weights = materialise(
        weights.selectExpr(
            "geo_id", "location_id", "residents", "residents * area_pct as people"
        )
    )
    shares = with_group_share(weights, "people", ["location_id"], "share").join(
        locations, "location_id"
    )
    area_sessions = shares.groupBy("geo_id", "residents").agg(
        expr("sum(share * sessions) as sessions")
    )
    return area_sessions.selectExpr(
        "geo_id", "sessions", "sessions / residents as per_resident"
    )


def audience_profile(
    facts: Measures, crosswalk: DataFrame, locations: DataFrame, report: DataFrame
) -> DataFrame:
    """Compute the session-weighted mean catchment ``rate`` for each view and census variable."""
    rates = _catchment_measures(facts, crosswalk).per(RESIDENTS_VARIABLE)
    populated_rates = materialise_lookup(rates.rows.where("denominator > 0"))
    traffic, row_count = materialise_with_count(
        with_location_ids(report.where("sessions > 0"), locations)
    )
    # Repartition by view before joining the rates, so each task holds aggregation state only for its own views.
    traffic = repartition_by_size(
        traffic, len(traffic.columns) * row_count, "view_id"
    ).join(populated_rates, "location_id")
    exploded_rates = Measures(traffic, rates.names).cells().dropna(subset="value")
    profile = exploded_rates.groupBy("view_id", "slot").agg(
        F.sum("sessions").alias("sessions"),
        expr("sum(sessions * value) / sum(sessions) as rate"),
    )
    return profile.select("view_id", rates.name_of("slot"), "sessions", "rate")


def age_index(
    facts: Measures,
    crosswalk: DataFrame,
    locations: DataFrame,
    sessions_by_bracket: DataFrame,
) -> DataFrame:
    """Index each age bracket's share of a location's sessions against its share of the catchment's adults."""
    adult_counts = _catchment_measures(
        facts.select(list(BRACKET_VARIABLES.values())), crosswalk
    )
    counts_with_total = adult_counts.rows.withColumn(
        "adults", expr("aggregate(`values`, 0D, (total, n) -> total + n)")
    )
    census = (
        Measures(counts_with_total, tuple(BRACKET_VARIABLES))
        .long()
        .withColumnRenamed("name", "age_bracket")
    )
    traffic = with_location_ids(sessions_by_bracket, locations)
    brackets = census.join(traffic, ["location_id", "age_bracket"], "left").fillna(
        {"sessions": 0}
    )
    shares = brackets.select(
        "location_id",
        "age_bracket",
        "sessions",
        try_divide(
            "sessions", F.sum("sessions").over(Window.partitionBy("location_id"))
        ).alias("traffic_share"),
        try_divide("value", "adults").alias("census_share"),
    )
    return shares.withColumn(
        "age_index", expr("try_divide(100 * traffic_share, census_share)")
    )


def predict_demand(
    facts: Measures, crosswalk: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return ``actual`` and ``predicted`` log sessions, fitting a ridge regression on locations that are not ``held_out``."""
    rates = _catchment_measures(
        facts.select([RESIDENTS_VARIABLE, *DEMAND_VARIABLES]), crosswalk
    ).per(RESIDENTS_VARIABLE)
    examples = (
        rates.complete().rows.where("denominator >= 1").join(locations, "location_id")
    )
    examples = materialise(
        examples.selectExpr(
            "location_id",
            f"location_id % {HOLDOUT_MODULUS} = 0 as held_out",
            "log1p(sessions) as actual",
            "array(ln(denominator)) || `values` as features",
        )
    )
    prediction_col = fit_ridge(
        examples.where("not held_out"),
        "features",
        "actual",
        len(rates.names) + 1,
        DEMAND_PENALTY,
    )
    return examples.withColumn("predicted", prediction_col).drop("features")


def holdout_rmse(predictions: DataFrame) -> DataFrame:
    rmse = expr("sqrt(avg(pow(actual - predicted, 2))) as rmse")
    return predictions.where("held_out").agg(count("*").alias("n_held_out"), rmse)


def _catchment_measures(facts: Measures, crosswalk: DataFrame) -> Measures:
    return apportion_measures(facts, crosswalk, ["location_id"], "area_pct")
