"""Infer each census file's source, table and columns from its path and header."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode

from arealis.functions.codes import table_code
from arealis.functions.text import (
    clean_label,
    split_csv_record,
    is_in_sql,
    literal,
    suffix_duplicate_names,
    unquote,
)


@dataclass(frozen=True)
class Layout:
    """A publisher's file layout. If ``area_label`` is not set, the area code is read from the first field."""

    source: str
    path_pattern: str
    dictionary_column: str
    area_label: str | None = None
    ignored_labels: tuple[str, ...] = ()


_BREAKDOWN_LABEL = "rural_urban"
_DESCRIPTIVE_LABELS = ("date", "geography", _BREAKDOWN_LABEL)
LAYOUTS = (
    Layout(
        "ew2011",
        r"2011/england_wales/[^/]*\.csv",
        "eng_wa_name",
        "geography_code",
        _DESCRIPTIVE_LABELS,
    ),
    Layout("scotland", r"2011/scotland/KS/[^/]*\.csv", "scot_name"),
    Layout(
        "ew2021",
        r"2021/england_wales/.*-oa\.csv",
        "eng_wa_name",
        "geography_code",
        _DESCRIPTIVE_LABELS,
    ),
)


def classify_files(files: DataFrame) -> DataFrame:
    """Add each file's ``source`` and ``table_code``. Either is null if it cannot be derived from the path."""
    cases = [
        f"when file_path rlike {literal(f'^{layout.path_pattern}$')} then '{layout.source}'"
        for layout in LAYOUTS
    ]
    return files.withColumns(
        {
            "source": expr(f"case {' '.join(cases)} end"),
            "table_code": table_code("file_path"),
        }
    )


def catalogue_files(files: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Classify files and flag as ``wanted`` those with a known layout whose table has an included variable."""
    included_tables = (
        dictionary.where("included")
        .select("table_code", lit(True).alias("listed"))
        .distinct()
    )
    joined = classify_files(files).join(included_tables, "table_code", "left")
    return joined.withColumn(
        "wanted", expr("source is not null and listed is not null")
    ).drop("listed")


def header_labels(files: DataFrame) -> DataFrame:
    """Explode ``csv_header`` into one row per field, with ``position``, ``label`` and a unique ``clean_label``."""
    other_cols = [name for name in files.columns if name != "csv_header"]
    fields = files.select(
        *other_cols, posexplode(split_csv_record("csv_header")).alias("index", "field")
    )
    labels = fields.select(
        *other_cols,
        (col("index") + 1).alias("position"),
        unquote("field").alias("label"),
    )
    cleaned = labels.withColumn("clean_label", clean_label("label"))
    return cleaned.withColumn(
        "clean_label", suffix_duplicate_names("clean_label", ["file_id"], "position")
    )


def measure_columns(files: DataFrame) -> DataFrame:
    """Return one row per measure column of every file with a known layout.

    ``area_position`` is the position of the file's area code field. ``breakdown_position`` is the position of the field
    that marks a line as total, rural or urban, or null if the file has none.
    """
    known_files = (
        classify_files(files).where("source is not null").coalesce(1)
    )  # Only one row per file
    is_area_code = _case_by_layout(
        lambda layout: (
            f"clean_label = {literal(layout.area_label)}"
            if layout.area_label
            else "position = 1"
        )
    )
    is_ignored = _case_by_layout(
        lambda layout: is_in_sql("clean_label", layout.ignored_labels)
    )
    return (
        header_labels(known_files)
        .selectExpr(
            "*",
            f"min(if({is_area_code}, position, null)) over (partition by file_id) as area_position",
            f"min(if(clean_label = '{_BREAKDOWN_LABEL}', position, null)) over (partition by file_id) as breakdown_position",
        )
        .where(f"not {is_area_code} and not {is_ignored}")
        .select(
            "file_id",
            "area_position",
            "breakdown_position",
            "position",
            "source",
            "table_code",
            "clean_label",
        )
    )


def expected_labels(variables: DataFrame) -> DataFrame:
    """Unpivot the included variables to give the ``clean_label`` that each ``source`` uses for each variable."""
    stack_args = ", ".join(
        f"'{layout.source}', {layout.dictionary_column}" for layout in LAYOUTS
    )
    stack_expr = f"stack({len(LAYOUTS)}, {stack_args}) as (source, clean_label)"
    return variables.selectExpr("entry_id", "table_code", "name", stack_expr).where(
        "clean_label is not null"
    )


def variable_columns(files: DataFrame, variables: DataFrame) -> DataFrame:
    """Match measure columns to named dictionary entries. ``slot`` is the lowest ``entry_id`` for each ``name``."""
    expected = expected_labels(variables).where("name is not null")
    expected = expected.selectExpr(
        "*", "min(entry_id) over (partition by name) as slot"
    )
    return (
        measure_columns(files)
        .join(expected, ["source", "table_code", "clean_label"])
        .drop("clean_label")
    )


def _case_by_layout(condition: Callable[[Layout], str]) -> str:
    cases = [
        f"when {literal(layout.source)} then {condition(layout)}" for layout in LAYOUTS
    ]
    return f"case source {' '.join(cases)} end"
