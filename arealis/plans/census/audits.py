"""Data quality reports for diagnosing an incomplete census build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from arealis.operators.joins import join_null_safe
from arealis.plans.census.cells import ColumnMap
from arealis.plans.census.dictionary import included_variables
from arealis.plans.census.layouts import (
    catalogue_files,
    expected_labels,
    measure_columns,
    variable_columns,
)
from arealis.runtime import materialise
from arealis.sources.census_delivery import CensusDelivery


def find_duplicate_cells(delivery: CensusDelivery, dictionary: DataFrame) -> DataFrame:
    """Find duplicate cells per source, area and variable, with their count ``n`` and distinct count ``n_values``.

    Lines are counted first, so only the few with a duplicate source, table and area are exploded into cells.
    """
    column_map = ColumnMap.of(
        variable_columns(delivery.files, included_variables(dictionary))
    )
    lines = column_map.split(delivery.lines).where("geo_id is not null")
    if len(column_map.columns["entry_id"].unique()) == len(
        column_map.names
    ):  # Else unique lines can repeat a name
        keys = ["source", "table_code", "geo_id"]
        lines = join_null_safe(
            lines,
            materialise(lines.groupBy(*keys).count().where("count > 1")),
            keys,
            "left_semi",
        )
    groups = column_map.cells(lines).groupBy("source", "geo_id", "name")
    return groups.agg(
        count("*").alias("n"), count_distinct("value").alias("n_values")
    ).where("n > 1")


def find_unmatched_labels(delivery: CensusDelivery, dictionary: DataFrame) -> DataFrame:
    """For each ``wanted`` file, find measure columns that match no variable and expected variables that are absent."""
    required_files = catalogue_files(delivery.files, dictionary).where("wanted")
    expected = required_files.join(
        expected_labels(included_variables(dictionary)), ["source", "table_code"]
    )
    actual = measure_columns(required_files.select(delivery.files.columns))
    labels = actual.join(
        expected.select("file_id", "clean_label", "entry_id"),
        ["file_id", "clean_label"],
        "full",
    )
    labels = materialise(
        labels.where("position is null or entry_id is null").drop("entry_id")
    )

    unmatched_cells = ColumnMap.of(labels.where("position is not null")).read(
        delivery.lines
    )
    numeric_counts = unmatched_cells.groupBy("file_id", "clean_label").agg(
        count("value").alias("n_numbers")
    )
    problems = labels.selectExpr(
        "file_id",
        "clean_label",
        "if(position is null, 'absent', 'unclaimed') as problem",
    )
    return (
        problems.distinct()
        .join(numeric_counts, ["file_id", "clean_label"], "left")
        .fillna({"n_numbers": 0})
    )
