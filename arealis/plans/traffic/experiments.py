"""Geo experiments for regional advertising: control market selection and campaign lift measurement."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    concat,
    datediff,
    floor,
    lit,
    when,
)

from arealis.operators.best_matches import top_k_matches
from arealis.operators.series import (
    dense_series,
    total,
    is_non_constant,
    with_unit_vector,
)
from arealis.plans.traffic.reports import total_sessions
from arealis.runtime import materialise, evaluate_once


@dataclass(frozen=True)
class WeekRange:
    """A range of ``count`` consecutive seven-day weeks beginning on ``start``."""

    start: date
    count: int

    @classmethod
    def starting(cls, start: str | date, count: int) -> WeekRange:
        if count < 1:
            raise ValueError("a period has at least one week")
        return cls(date.fromisoformat(str(start)), count)

    @property
    def end(self) -> date:
        return self.start + timedelta(weeks=self.count, days=-1)

    def number(self, date_col: str = "session_date") -> Column:
        """Return the zero-based week index of ``date_col``, or null for dates outside the range."""
        day_offset = datediff(date_col, lit(str(self.start)).cast("date"))
        return when(
            day_offset.between(0, 7 * self.count - 1), floor(day_offset / 7).cast("int")
        )


def match_markets(
    weekly_sessions: DataFrame,
    regions: DataFrame,
    market_col: str,
    n_weeks: int,
    n_controls: int,
) -> DataFrame:
    """Select controls for each market: those with the most correlated weekly sessions that share no region with it.

    ``weekly_sessions`` holds ``sessions`` per market and ``week``; ``regions`` holds each market's ``region_id``s, if any.
    Markets with a constant series are excluded. ``size_ratio`` scales the control's sessions to the market's.
    """
    series = dense_series(
        weekly_sessions, [market_col], "week", "sessions", n_weeks, "series"
    )
    region_tags = regions.groupBy(market_col).agg(
        collect_set(concat(lit("region "), "region_id")).alias("regions")
    )
    markets = with_unit_vector(series, "series", "vector").join(
        region_tags, market_col, "left"
    )
    tags_expr = f"array_append(coalesce(regions, array()), concat('market ', {market_col})) as tags"
    markets = materialise(
        markets.selectExpr(
            f"{market_col} as key",
            "vector",
            tags_expr,
            f"{total('series')} as sessions",
        )
    )

    matches = top_k_matches(markets, markets, n_controls).join(
        markets.select("key", "sessions"), "key"
    )
    return matches.join(
        markets.selectExpr("key as match", "sessions as control_sessions"), "match"
    ).selectExpr(
        f"key as {market_col}",
        "position",
        "match as control_id",
        "least(1D, greatest(-1D, score)) as correlation",
        "sessions / control_sessions as size_ratio",
    )


def experiment_week_index(baseline: WeekRange, campaign: WeekRange) -> Column:
    """Return a zero-based index over the baseline weeks, then the campaign weeks. Dates in any gap map to null."""
    if baseline.count < 3 or campaign.start <= baseline.end:
        raise ValueError(
            "a campaign needs at least three base weeks, all of them before it starts"
        )
    return coalesce(baseline.number(), campaign.number() + baseline.count)


def campaign_lift(
    weekly_sessions: DataFrame, n_base: int, n_campaign: int
) -> DataFrame:
    """Estimate lift per view and region as actual campaign sessions minus those predicted from the other regions.

    ``weekly_sessions`` holds ``sessions`` per ``view_id``, ``region_id`` and :func:`experiment_week_index`. A linear
    regression fitted on the baseline weeks predicts a region's sessions from the total of all other regions (Kerman,
    Wang and Vaver 2017). ``std_error`` covers both campaign-period noise and the uncertainty of the fit. If that total
    is constant over the baseline, only ``actual`` is populated.
    """
    weekly_sessions = materialise(weekly_sessions)
    n_weeks = n_base + n_campaign
    region_series = dense_series(
        weekly_sessions, ["view_id", "region_id"], "week", "sessions", n_weeks, "own"
    )
    view_series = dense_series(
        total_sessions(weekly_sessions, "view_id", "week"),
        ["view_id"],
        "week",
        "sessions",
        n_weeks,
        "whole",
    )
    df = region_series.join(view_series, "view_id")
    regression_exprs = {
        "others": "zip_with(whole, own, (everywhere, here) -> everywhere - here)",
        "mean_x": f"{total(f'slice(others, 1, {n_base})')} / {n_base}",
        "mean_y": f"{total(f'slice(own, 1, {n_base})')} / {n_base}",
        "base": f"transform(slice(others, 1, {n_base}), (x, i) -> struct(x - mean_x as x, own[i] - mean_y as y))",
        "spread": f"if({is_non_constant('base.x')}, {total('base', 'v.x * v.x')}, null)",
        "slope": f"{total('base', 'v.x * v.y')} / spread",
        "shift": f"{total(f'slice(others, {n_base + 1}, {n_campaign})')} - {n_campaign} * mean_x",
    }
    for name, expr in regression_exprs.items():
        df = df.withColumn(name, evaluate_once(F.expr(expr)))
    residual_variance = f"{total('base', 'pow(v.y - slope * v.x, 2)')} / {n_base - 2}"
    return df.selectExpr(
        "view_id",
        "region_id",
        f"aggregate(slice(own, {n_base + 1}, {n_campaign}), 0L, (so_far, n) -> so_far + n) as actual",
        f"{n_campaign} * mean_y + slope * shift as expected",
        "actual - expected as lift",
        f"sqrt({residual_variance} * ({n_campaign} + {n_campaign**2}D / {n_base} + shift * shift / spread)) as std_error",
    )
