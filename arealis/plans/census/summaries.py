"""Summary tables derived from the census facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, try_divide

from arealis.functions.codes import country
from arealis.operators.measures import Measures, apportion
from arealis.operators.ranking import quantile_classes
from arealis.plans.census.dictionary import RESIDENTS_VARIABLE
from arealis.plans.postcodes.directory import parent_links

AGE_BANDS = (
    "age_0_to_17",
    "age_18_to_24",
    "age_25_to_34",
    "age_35_to_44",
    "age_45_to_54",
    "age_55_to_64",
    "age_65_plus",
)


def roll_up(facts: Measures, hierarchy: DataFrame) -> DataFrame:
    """Sum small areas to middle areas (MSOAs), districts and countries. A sum is null if any of its inputs is null."""
    links = facts.rows.select(
        "geo_id", country("geo_id").alias("parent_id"), lit("country").alias("level")
    )
    for level, parent_col in (("msoa", "msoa11cd"), ("lad", "ladcd")):
        links = links.union(
            parent_links(hierarchy, "lsoa11cd", parent_col).withColumn(
                "level", lit(level)
            )
        )
    totals = apportion(facts, links, ["level", "parent_id"])
    return totals.selectExpr(
        "level", "parent_id", "name", "n_sources as n_areas", "value"
    )


def compare_editions(
    earlier: Measures, later: Measures, countries: tuple[str, ...]
) -> DataFrame:
    """Full outer join two editions on area and variable, with ``growth`` as the ratio of ``later`` to ``earlier``."""
    editions = [
        facts.long()
        .where(country("geo_id").isin(*countries))
        .withColumnRenamed("value", column)
        for column, facts in (("earlier", earlier), ("later", later))
    ]
    return (
        editions[0]
        .join(editions[1], ["geo_id", "name"], "full")
        .withColumn("growth", try_divide("later", "earlier"))
    )


def district_quartiles(
    facts: Measures, hierarchy: DataFrame, areas: DataFrame, variable: str
) -> DataFrame:
    """Assign each area a ``quartile`` of the variable's per-resident ``rate`` within each of its parent districts."""
    rates = facts.rows.select(
        "geo_id",
        try_divide(facts.value(variable), facts.value(RESIDENTS_VARIABLE)).alias(
            "rate"
        ),
    )
    district_areas = (
        parent_links(hierarchy, "lsoa11cd", "ladcd")
        .toDF("geo_id", "ladcd")
        .join(areas, "geo_id")
    )
    return quantile_classes(
        district_areas.join(rates, "geo_id", "left"), "rate", ["ladcd"], "quartile"
    )
