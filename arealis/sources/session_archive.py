"""An archive of exported web sessions, partitioned by month so that date-range reports can prune partitions."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from arealis.functions.dates import month_start
from arealis.runtime import new_scratch_path
from arealis.sources.files import FileSystem
from arealis.sources.tables import SCHEMAS, InputTables

MONTH_COLUMN = "session_month"

# An inclusive (start, end) date range. None leaves that side unbounded.
Period = tuple[str | date | None, str | date | None]


@dataclass(frozen=True)
class SessionArchive:
    """A Parquet table with the columns of ``web_sessions``, partitioned by the month of ``session_date``."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, tables: InputTables, folder: str | None = None) -> SessionArchive:
        """Open the archive in ``folder`` (a scratch path by default), creating it from ``web_sessions`` if needed.

        Fails if the directory exists but its initial write never completed, since it may contain partial data.
        """
        archive = cls(
            tables.spark, str(folder or new_scratch_path(tables.spark, "archive"))
        )
        if not FileSystem(tables.spark, archive.folder).exists(
            f"{archive.folder}/_SUCCESS"
        ):
            archive._write(tables["web_sessions"], "errorifexists")
        return archive

    def append(self, sessions_df: DataFrame) -> None:
        """Append an export without rewriting existing rows. Late-arriving rows go to their session's month."""
        self._write(sessions_df, "append")

    def read(self, *periods: Period) -> DataFrame:
        """Return the rows that fall in any of the periods, or all rows if no period is given."""
        df = self.spark.read.schema(
            f"{SCHEMAS['web_sessions']}, {MONTH_COLUMN} date"
        ).parquet(self.folder)
        if periods:
            bounded_periods = [
                (start or date.min, end or date.max) for start, end in periods
            ]
            date_ranges = [
                [lit(str(day)).cast("date") for day in period]
                for period in bounded_periods
            ]
            month_ranges = [[month_start(start), end] for start, end in date_ranges]
            df = df.where(_in_any_range(MONTH_COLUMN, month_ranges)).where(
                _in_any_range("session_date", date_ranges)
            )
        return df.drop(MONTH_COLUMN)

    def _write(self, sessions_df: DataFrame, mode: str) -> None:
        # Rebalance so that a low-volume month gets one file while a high-volume month is still written in parallel.
        rebalanced_df = sessions_df.withColumn(
            MONTH_COLUMN, month_start("session_date")
        ).hint("rebalance", MONTH_COLUMN)
        writer = rebalanced_df.sortWithinPartitions(
            MONTH_COLUMN, "session_date"
        ).write.partitionBy(MONTH_COLUMN)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self.folder, mode
        )


def _in_any_range(column: str, ranges: list[list[Column]]) -> Column:
    return reduce(operator.or_, (col(column).between(*bounds) for bounds in ranges))
