"""Entry points for the streaming jobs.

Each job processes the exports that arrived since its last run with the same ``output_dir`` and returns its stored
table. Exports are the Parquet files in ``exports_dir``, defaulting to those of the ``web_sessions`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lit,
    struct,
    timestamp_micros,
    when,
)

from arealis.functions.dates import month_start, quarter_start, utc_date, week_start
from arealis.operators.joins import join_null_safe, distinct_new_rows
from arealis.operators.spatial.layers import to_degrees
from arealis.operators.spatial.pieces import index_rings
from arealis.plans.boundaries.layers import select_layer
from arealis.plans.traffic import reports
from arealis.plans.traffic.locations import sessions_by_zone
from arealis.plans.traffic.reports import (
    MIN_PANEL_ROWS,
    PLACE_COLUMNS,
    filter_home_country,
    total_sessions,
)
from arealis.runtime import materialise, repartition_scan
from arealis.sources.store import DatasetStore
from arealis.sources.tables import InputTables
from arealis.streaming.exports import MicroBatch, ExportStream


def stream_weekly_city_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    exports_dir: str | None = None,
) -> DataFrame:
    """Aggregate weekly sessions per city, including how many were exported more than a day late."""
    name = "weekly_city_sessions"
    store = DatasetStore(spark, output_dir)

    def sum_sessions(df: DataFrame) -> DataFrame:
        return df.groupBy("week_start", "city").agg(
            *(F.sum(c).alias(c) for c in ("sessions", "late_sessions"))
        )

    def process_batch(batch: MicroBatch) -> None:
        is_late = datediff(utc_date("exported_at"), "session_date") > 1
        late_sessions = (
            when(is_late, col("sessions")).otherwise(0).alias("late_sessions")
        )
        week = week_start("session_date").alias("week_start")
        updates_df = filter_home_country(batch.rows).select(
            week, "city", "sessions", late_sessions
        )
        batch.merge(name, updates_df, sum_sessions, period=quarter_start("week_start"))

    columns = ["session_date", "country", "city", "sessions", "exported_at"]
    ExportStream.open(
        InputTables(spark, input_dir), store, name, columns, exports_dir
    ).run(process_batch)
    return store.load(name)


def stream_district_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    exports_dir: str | None = None,
) -> DataFrame:
    """Aggregate monthly sessions by the district containing their coordinates. Unmatched ones get a null district."""
    name = "district_sessions"
    tables = InputTables(spark, input_dir)
    store = DatasetStore(spark, output_dir)
    districts = select_layer(tables["area_boundaries"], "lad").selectExpr(
        "geo_id as ladcd", "geom"
    )
    districts = index_rings(to_degrees(repartition_scan(districts)))

    def process_batch(batch: MicroBatch) -> None:
        sessions_df = filter_home_country(batch.rows).withColumn(
            "month_start", month_start("session_date")
        )
        updates_df = sessions_by_zone(sessions_df, districts, "month_start")
        batch.merge(
            name,
            updates_df,
            lambda df: total_sessions(df, "ladcd", "month_start"),
            quarter_start("month_start"),
        )

    columns = ["session_date", "country", "latitude", "longitude", "sessions"]
    ExportStream.open(tables, store, name, columns, exports_dir).run(process_batch)
    return store.load(name)


def stream_new_locations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    exports_dir: str | None = None,
) -> DataFrame:
    """Track when and by which view each geolocated place was first reported, as a signal to recompute catchments.

    The table is partitioned by the quarter of the first report. A batch rewrites only the partitions that gain a place,
    and those that lose one because a late-arriving record has an earlier timestamp.
    """
    name = "location_register"
    store = DatasetStore(spark, output_dir)
    first_seen = struct("first_exported_at", "first_view_id")

    def get_first_seen(df: DataFrame) -> DataFrame:
        return df.groupBy(*PLACE_COLUMNS).agg(F.min(first_seen).alias("first"))

    def process_batch(batch: MicroBatch) -> None:
        batch_df = filter_home_country(batch.rows).selectExpr(
            *PLACE_COLUMNS,
            "exported_at as first_exported_at",
            "view_id as first_view_id",
        )
        existing_df = store.load_alongside(name, batch_df).select(
            *PLACE_COLUMNS, first_seen.alias("known")
        )
        joined_df = join_null_safe(
            reports.located_places(get_first_seen(batch_df)),
            existing_df,
            PLACE_COLUMNS,
            "left",
        )
        changed_df = joined_df.where("known is null or first < known")
        updates_df = materialise(
            changed_df.selectExpr(
                *PLACE_COLUMNS, "inline(array_compact(array(first, known)))"
            )
        )
        quarter = quarter_start(utc_date("first_exported_at"))
        batch.merge(
            name,
            updates_df,
            lambda df: get_first_seen(df).select(*PLACE_COLUMNS, "first.*"),
            quarter,
        )

    columns = ["view_id", "country", *PLACE_COLUMNS, "exported_at"]
    ExportStream.open(
        InputTables(spark, input_dir), store, name, columns, exports_dir
    ).run(process_batch)
    return store.load(name)


def stream_distinct_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    exports_dir: str | None = None,
) -> DataFrame:
    """Ingest the exports into a deduplicated table and return a summary of it by view and month.

    Duplicates share an export timestamp, so a batch is compared only with the stored rows in its own time range. Each
    task handles a contiguous part of that range, which keeps the number of output files small.
    """
    name = "clean_sessions"
    store = DatasetStore(spark, output_dir)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(name):
            return
        export_month = month_start(utc_date("exported_at"))
        bounds = batch.rows.selectExpr(
            "unix_micros(min(exported_at))", "unix_micros(max(exported_at))"
        ).first()
        in_range = col("exported_at").between(
            *(timestamp_micros(lit(bound).cast("bigint")) for bound in bounds)
        )
        existing_df = store.load_alongside(name, batch.rows, export_month).where(
            in_range
        )
        store.append(
            name,
            distinct_new_rows(batch.rows, existing_df, ["exported_at"]),
            period=export_month,
            notes=batch.notes,
        )

    ExportStream.open(
        InputTables(spark, input_dir), store, name, ["*"], exports_dir
    ).run(process_batch)
    by_view_month = store.load(name).groupBy(
        "view_id", month_start("session_date").alias("month_start")
    )
    return by_view_month.agg(
        count("*").alias("n_rows"), F.sum("sessions").alias("sessions")
    )


def stream_traffic_benchmark(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    exports_dir: str | None = None,
    min_rows: int = MIN_PANEL_ROWS,
) -> DataFrame:
    """Refresh the traffic benchmark after each batch from the stored totals of all views.

    The panel is reselected on every refresh, so a view's full history is included when it enters the panel and excluded
    when it leaves. Each batch writes only its own partial aggregates. Per-view totals are stored separately from
    per-place totals and determine the few candidate views for the panel; only those views' places are aggregated.
    """
    name = "current_traffic_benchmark"
    tables = InputTables(spark, input_dir)
    store = DatasetStore(spark, output_dir)

    def sum_by_view(df: DataFrame) -> DataFrame:
        return df.groupBy("view_id").agg(
            *(F.sum(c).alias(c) for c in ("sessions", "n_rows"))
        )

    def sum_by_view_and_place(df: DataFrame) -> DataFrame:
        return total_sessions(df, "view_id", *PLACE_COLUMNS)

    def process_batch(batch: MicroBatch) -> None:
        sessions_df = reports.filter_sessions(batch.rows).select(
            "view_id", *PLACE_COLUMNS, "sessions"
        )
        batch.accumulate("view_place_totals", sessions_df, sum_by_view_and_place)
        batch.accumulate(
            "view_totals",
            sessions_df.selectExpr("view_id", "sessions", "1L as n_rows"),
            sum_by_view,
        )
        # A view's row count is an upper bound on its place count, so this pre-filter never drops a panel member.
        top_views_df = reports.top_view_per_website(
            sum_by_view(store.load("view_totals")), tables["web_views"], min_rows
        )
        top_views_df = materialise(top_views_df.select("view_id", "website_url"))
        report_df = reports.report(store.load("view_place_totals"), top_views_df)
        store.save(name, reports.benchmark(report_df, top_views_df, min_rows))
        store.expire(name)

    columns = ["view_id", "session_date", "country", *PLACE_COLUMNS, "sessions"]
    ExportStream.open(tables, store, name, columns, exports_dir).run(process_batch)
    return store.load(name)
