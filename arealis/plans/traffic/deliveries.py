"""Incremental loads of traffic exports into stored tables, one batch (delivery) at a time, without rereading history."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from arealis.functions.dates import month_start, quarter_start, utc_date
from arealis.operators.joins import join_null_safe
from arealis.plans.traffic.locations import assign_location_ids
from arealis.plans.traffic.reports import PLACE_COLUMNS
from arealis.runtime import new_scratch_path
from arealis.sources.files import FileSystem
from arealis.sources.store import DatasetStore

MONTHLY_TOTALS_DATASET = "monthly_traffic_totals"
LOCATION_LIST_DATASET = "location_list"

_TOTAL_KEYS = ("view_id", "month_start", "country", "city")


def with_quarter(sessions: DataFrame) -> DataFrame:
    """Add ``quarter``, the first day of the UTC quarter in which a row was exported, which identifies its batch."""
    return sessions.withColumn("quarter", quarter_start(utc_date("exported_at")))


def split_by_quarter(df: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Partition rows by ``quarter`` in a single pass and yield the batches in chronological order."""
    spark = df.sparkSession
    staging_dir = new_scratch_path(df.sparkSession, "deliveries")
    df.write.partitionBy("quarter").parquet(staging_dir)
    schema = df.drop("quarter").schema
    for entry in FileSystem(spark, staging_dir).names(staging_dir):
        if entry.startswith("quarter="):
            yield date.fromisoformat(entry.partition("=")[2]), spark.read.schema(
                schema
            ).parquet(f"{staging_dir}/{entry}")


def monthly_totals(sessions: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate a batch of sessions to the grain of the stored monthly totals."""
    return (
        sessions.withColumn("month_start", month_start("session_date"))
        .groupBy(*extra_keys, *_TOTAL_KEYS)
        .agg(
            F.sum("sessions").alias("sessions"),
            lit(1).alias("n_deliveries"),
            F.max("exported_at").alias("last_exported_at"),
        )
    )


def upsert_totals(store: DatasetStore, batch_id: str, totals: DataFrame) -> None:
    """Upsert a batch into the stored totals, rewriting only the affected months.

    Each batch is tracked by its ID, row count and checksum, so replaying an unchanged batch is a no-op. A changed
    batch, such as a quarter that is still open, replaces its previous contribution, which each stored row records in
    ``parts``.
    """
    applied_batches = store.notes(MONTHLY_TOTALS_DATASET).get("deliveries", {})
    # xxhash64 ignores null arguments, so hash each column's null flag as well.
    row_hash = xxhash64(*totals.columns, *map(isnull, totals.columns))
    months = sort_array(collect_set(col("month_start").cast("string"))).alias("months")
    fingerprint = (
        totals.agg(
            count("*").alias("n_rows"), bit_xor(row_hash).alias("checksum"), months
        )
        .first()
        .asDict()
    )
    if applied_batches.get(batch_id) == fingerprint:
        return

    def replace_batch_totals(df: DataFrame) -> DataFrame:
        partial_totals = df.select(
            *_TOTAL_KEYS, isnull("n_deliveries").alias("is_new"), inline("parts")
        )
        return _sum_partial_totals(
            partial_totals.where(col("is_new") | (col("delivery") != batch_id))
        )

    partial_total = struct(
        lit(batch_id).alias("delivery"), "sessions", "last_exported_at"
    )
    store.merge(
        MONTHLY_TOTALS_DATASET,
        totals.withColumns(
            {"parts": array(partial_total), "n_deliveries": lit(None).cast("int")}
        ),
        replace_batch_totals,
        period=col("month_start"),
        periods={
            *fingerprint["months"],
            *applied_batches.get(batch_id, fingerprint)["months"],
        },
        notes={"deliveries": applied_batches | {batch_id: fingerprint}},
    )


def append_new_locations(
    store: DatasetStore, batch_date: date, places: DataFrame
) -> None:
    """Append a batch's distinct places that are not yet stored, with sequential IDs. Existing IDs are unchanged."""
    last_id = store.notes(LOCATION_LIST_DATASET).get("last_id", 0)
    if last_id:
        places = join_null_safe(
            places, store.load(LOCATION_LIST_DATASET), PLACE_COLUMNS, "left_anti"
        )
    new_locations = assign_location_ids(places).select(
        (col("location_id") + last_id).alias("location_id"),
        *PLACE_COLUMNS,
        lit(batch_date).alias("added_in"),
    )
    if n_added := new_locations.count():
        store.append(
            LOCATION_LIST_DATASET, new_locations, notes={"last_id": last_id + n_added}
        )


def _sum_partial_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy(*_TOTAL_KEYS).agg(
        F.sum("sessions").alias("sessions"),
        count("*").cast("int").alias("n_deliveries"),
        F.max("last_exported_at").alias("last_exported_at"),
        sort_array(
            collect_list(struct("delivery", "sessions", "last_exported_at"))
        ).alias("parts"),
    )
