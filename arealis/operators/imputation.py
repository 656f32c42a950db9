"""Zone totals with ratio imputation of missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

from arealis.operators.measures import Measures
from arealis.runtime import repartition_by_size

_IS_DONOR = "value is not null and part_size > 0"
_RATE = f"sum(if({_IS_DONOR}, value, null)) / sum(if({_IS_DONOR}, part_size, null))"


def impute_totals(
    parts: Measures,
    size_variable: str,
    zone_mapping: DataFrame,
    zone_keys: Sequence[str],
) -> DataFrame:
    """Sum every variable by zone, imputing null values. ``zone_mapping`` assigns parts to zones.

    A null is imputed as the part's ``size_variable`` times the donor rate. *Donors* are parts with a non-null value and
    a positive size, and their rate is ``sum(value) / sum(size)``. Donors in the same zone are preferred. A zone without
    donors falls back to the overall rate, which counts each donor once, whether it is in several zones or in none. The
    value stays null if the size is missing or there are no donors.

    Returns the zone keys, ``slot``, ``name``, ``value`` (null if any value could not be imputed) and ``n_filled``. A
    zone's nulls share one rate, so they are imputed after aggregation and rates are never joined back to the parts.
    Parts are repartitioned by zone as wide rows, so each task holds only the aggregates of its own zones.
    """
    parts_with_size = parts.rows.withColumn("part_size", parts.value(size_variable))
    overall_rates = (
        Measures(parts_with_size, parts.names)
        .cells()
        .groupBy("slot")
        .agg(expr(f"{_RATE} as overall_rate"))
    )
    parts_with_zone = parts_with_size.join(
        zone_mapping.select(*parts.keys, *zone_keys), parts.keys
    )
    cells = Measures(
        repartition_by_size(
            parts_with_zone, len(parts.names) * zone_mapping.count(), *zone_keys
        ),
        parts.names,
    ).cells()
    totals = cells.groupBy(*zone_keys, "slot").agg(
        expr("coalesce(sum(value), 0D) as known"),
        expr(f"{_RATE} as own_rate"),
        expr("count_if(value is null) as n_gaps"),
        expr("count_if(value is null and part_size is not null) as n_sized_gaps"),
        expr("sum(if(value is null, part_size, null)) as gap_size"),
    )
    totals_with_rate = totals.join(broadcast(overall_rates), "slot").withColumn(
        "rate", coalesce("own_rate", "overall_rate")
    )
    return totals_with_rate.select(
        *zone_keys,
        "slot",
        parts.name_of("slot"),
        expr(
            "case n_gaps when 0 then known when n_sized_gaps then known + gap_size * rate end as value"
        ),
        expr("if(rate is null, 0, n_sized_gaps) as n_filled"),
    )
