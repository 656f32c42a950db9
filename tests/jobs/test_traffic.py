"""Test the traffic jobs that have no SQL equivalent, and the options of the job entry points."""

import numpy as np
import pytest
from pytest import approx

from arealis.plans.traffic import reports
from arealis.sources.store import DatasetStore
from tests.support.datasets import assert_same_rows

UK_SESSIONS_FILTER = "country = 'United Kingdom' AND year(session_date) IN (2021, 2022)"


def test_raking_matches_iterative_proportional_fitting(data):
    query = f"""
        SELECT city, coalesce(age_bracket || '_' || gender, 'unknown') AS age_gender, sum(sessions)::BIGINT AS sessions
        FROM web_sessions WHERE {UK_SESSIONS_FILTER} AND city <> '(not set)' GROUP BY ALL HAVING sum(sessions) > 0
    """
    table = (
        data.sql(query)
        .to_pandas()
        .pivot(index="city", columns="age_gender", values="sessions")
        .fillna(0)
    )
    observed = table.drop(columns="unknown")
    city_totals = table.sum(axis=1).to_numpy()
    group_totals = observed.sum().to_numpy() / observed.sum().sum() * city_totals.sum()
    fitted = observed.to_numpy() + 1
    for _ in range(3000):
        fitted *= (city_totals / fitted.sum(axis=1))[:, None]
        fitted *= group_totals / fitted.sum(axis=0)
    actual = data.frame("demographic_raking").pivot(index="city", columns="age_gender")
    assert actual.observed.astype(float).equals(observed)
    assert actual.estimated.to_numpy() == approx(fitted, rel=1e-9)


def test_approx_reach_is_within_error_bounds(data):
    query = """
        SELECT a.*, s.sessions AS exact_sessions, n_rows
        FROM approx_view_reach a FULL JOIN view_report_snapshot s USING (view_id)
    """
    views = data.sql(query, "approx_view_reach", "view_report_snapshot").to_pandas()
    error = np.abs(views.approx_rows - views.n_rows)
    assert views.sessions.equals(views.exact_sessions)
    assert (error <= 0.05 * views.n_rows + 1).mean() >= 0.95
    assert (error <= 0.15 * views.n_rows + 3).all() and (
        error[views.n_rows == 0] == 0
    ).all()


def test_benchmark_computes_shares_before_dropping_unlocated_rows_and_uses_no_fallback_view(
    spark,
):
    sites = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, None)]
    views = spark.createDataFrame(sites, "view_id long, website_url string")
    sessions = {
        1: {"1": 60, "2": 20, "0": 20},
        2: {"1": 10, "2": 10, "3": 10},
        3: {"1": 10, "3": 40},
        4: {"1": 500},
    }
    sessions |= {5: {"1": 5, "2": 5}, 6: {"1": 900, "2": 900}}
    rows = [
        (view, "Town", latitude, "-0.0", n)
        for view in sessions
        for latitude, n in sessions[view].items()
    ]
    report = spark.createDataFrame(
        rows,
        "view_id long, city string, latitude string, longitude string, sessions long",
    )
    assert sorted(
        row.view_id for row in reports.select_panel(report, views, min_rows=2).collect()
    ) == [1, 3]
    benchmark_shares = {
        row.latitude: row.sessions_pct
        for row in reports.benchmark(report, views, min_rows=2).collect()
    }
    assert benchmark_shares == approx({1.0: 0.4, 2.0: 0.2, 3.0: 0.8})


def test_benchmark_saves_snapshot_and_rejects_overwrite(small, tmp_path):
    small.run("traffic_benchmark", tmp_path, min_rows=10)
    snapshot = DatasetStore(small.spark, tmp_path).load("view_reports")
    assert_same_rows(snapshot.toArrow(), small.expected("traffic_report"))
    with pytest.raises(FileExistsError):
        small.run("traffic_benchmark", tmp_path)


def test_report_accepts_date_range_dimensions_and_filter(small):
    march = {"start": "2021-03-01", "end": "2021-03-31"}
    actual = small.run(
        "traffic_report", **march, dimensions=["country"], where={"gender": "male"}
    )
    query = """
        SELECT view_id, country, sum(sessions)::BIGINT AS sessions FROM web_sessions JOIN web_views USING (view_id)
        WHERE gender = 'male' AND date_trunc('month', session_date) = '2021-03-01' GROUP BY ALL
    """
    assert_same_rows(actual.toArrow(), small.sql(query))


def test_results_are_unchanged_when_views_exceed_broadcast_threshold(
    small, monkeypatch
):
    monkeypatch.setattr(reports, "MAX_BROADCAST_VIEW_BYTES", 0)
    for job in ("traffic_report", "traffic_locations"):
        assert_same_rows(small.run(job).toArrow(), small.expected(job))


def test_report_with_broadcast_views_pushes_down_filters_and_shuffles_once(
    small, monkeypatch, capsys
):
    monkeypatch.setattr(reports, "MAX_BROADCAST_VIEW_BYTES", 1 << 20)
    small.run("traffic_report").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(country,United Kingdom)" in plan
        and "GreaterThanOrEqual(session_date,2021-01-01)" in plan
    )
    assert "age_bracket" not in plan and plan.count("hashpartitioning") == 1


def test_locations_include_all_views_when_view_name_is_none(small):
    query = f"""
        SELECT DISTINCT city, latitude, longitude FROM web_sessions JOIN web_views USING (view_id)
        WHERE {UK_SESSIONS_FILTER} AND session_date < '2021-02-01'
          AND (try_cast(latitude AS DOUBLE) <> 0 OR try_cast(longitude AS DOUBLE) <> 0)
    """
    assert (
        small.run("traffic_locations", view_name=None, end="2021-01-31").count()
        == small.sql(query).num_rows
    )
    assert small.run("traffic_locations", country="Nowhere").isEmpty()


def test_demographics_filter_by_view_and_city(small):
    breakdown = small.expected("city_demographics")
    shares = small.expected("city_demographic_shares")
    view = breakdown["view_id"][0].as_py()
    city = breakdown["city"][0].as_py()
    expected = breakdown.filter(
        [(row["view_id"], row["city"]) == (view, city) for row in breakdown.to_pylist()]
    )
    assert_same_rows(
        small.run("city_demographics", view_id=view, city=city).toArrow(), expected
    )
    assert small.run(
        "city_demographics",
        view_id=view,
        city=city,
        start="1990-01-01",
        end="1990-12-31",
    ).isEmpty()
    expected = shares.filter(shares["view_id"].to_numpy() == view)
    assert_same_rows(
        small.run("city_demographic_shares", view_id=view).toArrow(), expected
    )
