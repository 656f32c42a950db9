"""Feature engineering for segmentation: census rates per resident, standardised as z-scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, percentile_approx

from arealis.operators.measures import Measures
from arealis.operators.vectors import Vectors, double_array
from arealis.plans.census.dictionary import RESIDENTS_VARIABLE

QUARTILE_ACCURACY = 10_000


def usable_rates(facts: Measures, exempt: Sequence[str] = ()) -> Measures:
    """Return rates per resident for populated areas with no missing values. ``exempt`` variables are not divided."""
    rates = facts.complete().per(RESIDENTS_VARIABLE, exempt)
    return Measures(
        rates.rows.where("denominator > 0").withColumnRenamed(
            "denominator", "residents"
        ),
        rates.names,
    )


@dataclass(frozen=True)
class Scaling:
    """Standard scaler holding each rate's mean and sample standard deviation, which is 0 for a constant rate."""

    names: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, rates: Measures) -> Scaling:
        stddev = expr("if(min(value) = max(value), 0D, stddev_samp(value))")
        stats = sorted(
            rates.cells().groupBy("slot").agg(avg("value"), stddev).collect()
        )
        return cls(
            list(rates.names), [row[1] for row in stats], [row[2] for row in stats]
        )

    def apply(self, rates: Measures) -> DataFrame:
        """Add a ``vector`` column of z-scores. Rates with zero variance get a z-score of 0."""
        centred = f"zip_with(`values`, {double_array(self.means)}, (rate, mean) -> rate - mean)"
        scaled = f"zip_with({centred}, {double_array(self.deviations)}, (gap, sd) -> if(sd > 0, gap / sd, 0D))"
        return rates.rows.withColumn("vector", expr(scaled))


def standardise_rates(
    facts: Measures, exempt: Sequence[str] = ()
) -> tuple[Scaling, Vectors]:
    """Return the fitted scaler and the usable areas with ``residents``, rates (``values``) and z-scores (``vector``)."""
    rates = usable_rates(facts, exempt)
    scaling = Scaling.fit(rates)
    return scaling, Vectors(scaling.apply(rates), "geo_id", len(scaling.names))


def explode_variables(areas: DataFrame, scaling: Scaling) -> DataFrame:
    """Explode the rate and z-score arrays into one row per area and variable, with ``name``, ``rate`` and ``z``."""
    rates = Measures(areas, tuple(scaling.names))
    passthrough_columns = [name for name in rates.keys if name != "vector"]
    return rates.cells().select(
        *passthrough_columns,
        rates.name_of("slot"),
        expr("value as rate"),
        expr("vector[slot] as z"),
    )


def rate_quartiles(rates: Measures) -> DataFrame:
    """Return each rate's exact minimum and maximum, and its approximate quartiles from a mergeable sketch."""
    stats = rates.cells().groupBy("slot")
    stats = stats.agg(
        count("*").alias("n_areas"),
        F.min("value").alias("min_rate"),
        percentile_approx("value", [0.25, 0.5, 0.75], QUARTILE_ACCURACY).alias(
            "quartiles"
        ),
        F.max("value").alias("max_rate"),
    )
    quartiles = (expr(f"quartiles[{index}] as q{index + 1}") for index in range(3))
    return stats.select(
        rates.name_of("slot"), "n_areas", "min_rate", *quartiles, "max_rate"
    )
