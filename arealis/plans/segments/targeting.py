"""Advertising targeting for segments and websites, by television macro region and by postcode sector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from arealis.operators.best_matches import top_k_matches
from arealis.operators.series import dense_series, total
from arealis.runtime import materialise, evaluate_once

REACH_SCHEMA = "macro_name string, cluster int, n_areas bigint, residents double, share double, segment_index double"
MIN_SECTOR_RESIDENTS = 1


def reach_by_region(areas: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each segment's ``share`` of each macro region's residents and its index (national share = 100).

    ``areas`` has the ``cluster`` and ``residents`` of each ``geo_id``. An area is counted in each of its macro regions,
    but only once nationally. Areas with no named macro region are grouped under a null ``macro_name``.
    """
    region_areas = areas.join(
        regions.select("geo_id", "macro_name").distinct(), "geo_id", "left"
    )
    totals = region_areas.groupBy("macro_name", "cluster").agg(
        expr("count(*) n_areas"), expr("sum(residents) residents")
    )
    national = areas.groupBy("cluster").agg(F.sum("residents").alias("people"))
    # Both windows have small partitions, with one row per segment.
    national = national.selectExpr(
        "cluster", "people / sum(people) over () as national_share"
    )
    shares = totals.selectExpr(
        "*", "residents / sum(residents) over (partition by macro_name) as share"
    )
    return shares.join(national, "cluster").selectExpr(
        *shares.columns, "100 * share / national_share as segment_index"
    )


def top_sectors(
    areas: DataFrame, view_mix: DataFrame, sector_weights: DataFrame, k: int, top_n: int
) -> DataFrame:
    """Return the ``top_n`` sectors for each view, ranked by expected sessions ``per_thousand`` residents.

    ``view_mix`` has each view's ``sessions`` by ``cluster``. Dividing by segment population gives a session rate for
    each of the ``k`` segments. A sector's score is the inner product of those rates and its population shares by segment.
    """
    segment_sizes = areas.groupBy("cluster").agg(
        F.sum("residents").alias("segment_size")
    )
    rates = view_mix.join(segment_sizes, "cluster").selectExpr(
        "view_id", "cluster - 1 slot", "sessions / segment_size rate"
    )
    views = dense_series(
        rates.where("rate > 0"), ["view_id"], "slot", "rate", k, "rates"
    )
    # Shares sum to 1, so subtracting a constant from all rates preserves the ranking. With only the highest rate left
    # positive, a sector can only score well through its share of that segment, which tightens the search bounds.
    scale = evaluate_once(
        expr(
            "struct(array_max(rates) as best, element_at(sort_array(rates), -2) as second)"
        )
    )
    views = views.withColumn("scale", scale).selectExpr(
        "view_id as key",
        "transform(rates, rate -> (rate - scale.second) / scale.best) as vector",
        "scale",
    )

    population = sector_weights.join(areas, "geo_id").groupBy(
        "post_sector", expr("cluster - 1 as slot")
    )
    population = population.agg(expr("sum(residents * area_pct) as people"))
    sectors = dense_series(population, ["post_sector"], "slot", "people", k, "people")
    sectors = sectors.withColumn("residents", evaluate_once(expr(total("people"))))
    sectors = sectors.where(col("residents") >= MIN_SECTOR_RESIDENTS).selectExpr(
        "post_sector as key",
        "transform(people, n -> n / residents) as vector",
        "residents",
    )
    # Prune duplicate vectors: many sectors contain a single segment, and only the first top_n of a tie can be selected.
    sectors = sectors.selectExpr(
        "*", "row_number() over (partition by vector order by key) as n_alike"
    )
    sectors = sectors.where(col("n_alike") <= top_n)

    views, sectors = (
        materialise(df.withColumn("tags", array().cast("array<int>")))
        for df in (views, sectors)
    )
    matches = top_k_matches(views, sectors, top_n, decimals=12).join(
        views.select("key", "scale"), "key"
    )
    return matches.join(
        sectors.selectExpr("key as match", "residents"), "match"
    ).selectExpr(
        *("key as view_id", "position", "match as post_sector", "residents"),
        "1000 * greatest(0D, rounded * scale.best + scale.second) as per_thousand",
    )
