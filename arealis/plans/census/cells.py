"""Parse raw census CSV lines into cells using each file's own header."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnull

from arealis.functions.text import (
    clean_cell,
    split_csv_record,
    is_in_sql,
    parse_count,
    unquote,
)
from arealis.runtime import collect_bounded, evaluate_once, repartition_scan

MAX_COLUMNS = 500_000

_FILE_LEVEL_COLUMNS = ["source", "table_code", "area_position", "breakdown_position"]


@dataclass(frozen=True)
class ColumnMap:
    """The columns to read, as returned by ``measure_columns``, plus any extra attributes to attach to their cells.

    The map scales with the number of files and variables, not lines. It is size-checked and broadcast to avoid
    shuffling lines by file.
    """

    columns: pa.Table

    @classmethod
    def of(cls, columns: DataFrame) -> ColumnMap:
        return cls(collect_bounded(columns, MAX_COLUMNS, "census columns"))

    @property
    def names(self) -> dict[int, str]:
        """Mapping from slot to variable name. Requires the columns to have been matched to variables."""
        return dict(
            zip(self.columns["slot"].to_pylist(), self.columns["name"].to_pylist())
        )

    @property
    def most_per_line(self) -> int:
        """The maximum number of cells produced by a single line of any file."""
        return max(Counter(self.columns["file_id"].to_pylist()).values(), default=0)

    def only(self, attribute: str, values: Collection[str]) -> ColumnMap:
        return ColumnMap(
            self.columns.filter(
                pc.is_in(self.columns[attribute], pa.array(values, pa.string()))
            )
        )

    def split(self, lines: DataFrame) -> DataFrame:
        """Replace each non-empty ``csv_line`` of a mapped file with its ``fields``, ``geo_id`` and file attributes."""
        files = self.columns.group_by(["file_id", *_FILE_LEVEL_COLUMNS]).aggregate([])
        lines = repartition_scan(
            lines.where(
                f"csv_line != '' and {is_in_sql('file_id', files['file_id'].to_pylist())}"
            )
        )
        split_lines = lines.withColumn(
            "fields", evaluate_once(split_csv_record("csv_line"))
        ).drop("csv_line")
        split_lines = split_lines.join(
            broadcast(lines.sparkSession.createDataFrame(files)), "file_id"
        )
        return _with_field(split_lines, "area_position", "geo_id")

    def cells(self, split_lines: DataFrame, how: str = "inner") -> DataFrame:
        """Return one row per line and mapped column, with its ``raw_text`` and numeric ``value``.

        With ``how="left"``, each line of a file with no mapped columns is kept as one row with null cell columns.
        """
        columns = split_lines.sparkSession.createDataFrame(
            self.columns.drop_columns(_FILE_LEVEL_COLUMNS)
        )
        cells = _with_field(
            split_lines.join(broadcast(columns), "file_id", how), "position", "raw_text"
        )
        return cells.withColumn("value", parse_count("raw_text"))

    def read(self, lines: DataFrame) -> DataFrame:
        return self.cells(self.split(lines))


def filter_by_breakdown(split_lines: DataFrame, breakdown: str) -> DataFrame:
    """Keep lines whose rural/urban field equals ``breakdown``, is blank or is absent."""
    lines = _with_field(split_lines, "breakdown_position", "breakdown")
    return lines.where(isnull("breakdown") | (col("breakdown") == breakdown)).drop(
        "breakdown"
    )


def _with_field(df: DataFrame, position_col: str, output_col: str) -> DataFrame:
    return df.withColumn(
        output_col, unquote(f"get(fields, {position_col} - 1)")
    ).withColumn(output_col, clean_cell(output_col))
