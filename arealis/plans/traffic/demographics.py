"""Session breakdowns by age bracket and gender. Only some sessions have these attributes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    dense_rank,
    desc,
    expr,
    lit,
    posexplode,
    transform,
    try_divide,
)

from arealis.operators.joins import join_null_safe
from arealis.operators.measures import Measures
from arealis.operators.raking import rake
from arealis.operators.ranking import number_rows
from arealis.plans.traffic.reports import exclude_unknown_city, total_sessions
from arealis.runtime import (
    materialise_lookup,
    collect_bounded,
    repartition_by_size,
    materialise,
)

CITIES_PER_VIEW = 10
MAX_GROUPS = 1_000


def sessions_by_age_and_gender(sessions: DataFrame, *keys: str) -> DataFrame:
    """Sum ``sessions`` by ``keys`` and ``age_gender`` (e.g. ``18-24_male``), which is null if either part is null."""
    labelled = sessions.withColumn(
        "age_gender", concat("age_bracket", lit("_"), "gender")
    )
    return total_sessions(labelled, *keys, "age_gender")


def city_breakdown(sessions: DataFrame) -> DataFrame:
    complete_rows = sessions.where(
        "city is not null and age_bracket is not null and gender is not null"
    )
    return sessions_by_age_and_gender(
        complete_rows, "view_id", "city"
    ).withColumnRenamed("sessions", "sessions_demog")


def city_shares(
    sessions: DataFrame, n_cities: int = CITIES_PER_VIEW, by_sessions: bool = False
) -> DataFrame:
    """Return each demographic group's share of a city's total sessions, for the top ``n_cities`` of each view.

    Cities are ranked by name, or by session count if ``by_sessions`` is set. The unknown city is dropped after
    ranking, so it counts towards the limit. A city with no demographic data keeps one row.
    """
    # Spark applies the rank limit within each task before the shuffle, so both windows only see small partitions.
    groups = sessions_by_age_and_gender(sessions, "view_id", "city")
    sort_order = [asc_nulls_last("city")]
    if by_sessions:
        groups = groups.selectExpr(
            "*", "sum(sessions) over (partition by view_id, city) as city_sessions"
        )
        sort_order.insert(0, desc("city_sessions"))
    groups = groups.withColumn(
        "city_rank",
        dense_rank().over(Window.partitionBy("view_id").orderBy(*sort_order)),
    )
    groups = exclude_unknown_city(
        groups.where(col("city_rank") <= n_cities)
    ).selectExpr(
        "view_id",
        "city",
        "age_gender",
        "sum(sessions) over (partition by view_id, city) as sessions",
        "if(age_gender is null, null, sessions) as sessions_demog",
        "count(age_gender) over (partition by view_id, city) as n_groups",
    )
    groups = groups.where("age_gender is not null or n_groups = 0").drop("n_groups")
    return groups.withColumn("demog_pct", try_divide("sessions_demog", "sessions"))


def audience_index(
    sessions: DataFrame, views: DataFrame, panel: DataFrame
) -> DataFrame:
    """Index each demographic group's share of sessions per view and known city against the ``panel`` mean.

    The mean covers the panel views with sessions from that city, so a view missing the group contributes zero. Sessions
    of unknown age or gender form their own group. ``city_rank`` ranks all of a view's cities by descending sessions.
    """
    city_sessions = exclude_unknown_city(sessions).select(
        "view_id", "city", "age_bracket", "gender", "sessions"
    )
    city_sessions = repartition_by_size(
        city_sessions,
        len(city_sessions.columns) * city_sessions.count(),
        "view_id",
        "city",
    )
    # Collect each city's groups into one row before ranking to avoid joining the rank and total back afterwards.
    agg_exprs = expr("sum(sessions) as total"), expr(
        "collect_list(struct(age_gender, sessions)) as groups"
    )
    cities = (
        sessions_by_age_and_gender(city_sessions, "view_id", "city")
        .groupBy("view_id", "city")
        .agg(*agg_exprs)
    )
    cities = materialise(
        join_null_safe(
            cities,
            materialise_lookup(views.select("view_id")),
            ["view_id"],
            "left_semi",
        )
    )
    cities = number_rows(cities, [desc("total"), "city"], "city_rank", ["view_id"])
    shares = cities.select(
        "view_id", "city", "city_rank", "total", posexplode("groups")
    ).select("*", "col.*")
    shares = shares.withColumn("demog_pct", try_divide("sessions", "total"))

    panel_shares = shares.where("total > 0").join(
        materialise_lookup(panel.select("view_id")), "view_id", "left_semi"
    )
    # Each view has exactly one row with pos = 0 per city, so counting those rows gives the distinct view count.
    panel_aggs = F.sum("demog_pct").alias("panel_sum"), expr(
        "count_if(pos = 0) as n_first"
    )
    panel_aggs = materialise_lookup(
        panel_shares.groupBy("city", "age_gender").agg(*panel_aggs)
    )
    view_counts = materialise_lookup(
        panel_aggs.groupBy("city").agg(F.sum("n_first").alias("n_panel_views"))
    )
    return join_null_safe(
        shares.join(view_counts, "city", "left"),
        panel_aggs,
        ["city", "age_gender"],
        "left",
    ).selectExpr(
        *(
            "view_id",
            "city",
            "age_gender",
            "city_rank",
            "sessions as sessions_demog",
            "demog_pct",
        ),
        "coalesce(panel_sum, 0D) / n_panel_views as panel_pct",
        "try_divide(100 * demog_pct, panel_pct) as audience_index",
    )


def rake_breakdown(sessions: DataFrame) -> DataFrame:
    """Allocate each city's total sessions to demographic groups, raking to the national age and gender distribution.

    The fit is seeded with the ``observed`` sessions plus one, so that no group starts at zero.
    """
    cells = materialise(
        sessions_by_age_and_gender(exclude_unknown_city(sessions), "city").where(
            "sessions > 0"
        )
    )
    group_totals = collect_bounded(
        total_sessions(cells, "age_gender"), MAX_GROUPS, "age and gender groups"
    )
    group_totals = dict(zip(*group_totals.to_pydict().values()))
    groups = sorted(group for group in group_totals if group is not None)
    observed = np.array([group_totals[group] for group in groups], float)

    cities = cells.groupBy("city").agg(
        F.sum("sessions").alias("total"),
        expr(
            "map_from_entries(collect_list(if(age_gender is null, null, struct(age_gender, sessions)))) as seen"
        ),
    )
    counts = transform(
        lit(groups).cast("array<string>"),
        lambda group: coalesce(col("seen")[group], lit(0)),
    )
    seed = cities.select("city", "total", counts.alias("counts"))
    seed = Measures(
        seed.withColumn("values", expr("transform(counts, n -> n + 1D)")), tuple(groups)
    )
    fitted = rake(
        seed, "total", observed * sum(group_totals.values()) / max(observed.sum(), 1)
    )
    return fitted.cells().select(
        "city",
        fitted.name_of("slot").alias("age_gender"),
        expr("counts[slot] as observed"),
        expr("value as estimated"),
    )
