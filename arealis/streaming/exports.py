"""Streaming source for traffic exports, with idempotent micro-batch writes."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from arealis.runtime import create_empty_df
from arealis.sources.files import FileSystem
from arealis.sources.store import DatasetStore
from arealis.sources.tables import SCHEMAS, InputTables

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
MIN_FILE_ROWS = 50_000


@dataclass(frozen=True)
class ExportStream:
    """The stream of exports consumed by a named job. Its checkpoint is stored alongside the job's datasets."""

    store: DatasetStore
    name: str
    rows: DataFrame

    @classmethod
    def open(
        cls,
        tables: InputTables,
        store: DatasetStore,
        name: str,
        columns: Sequence[str],
        exports_dir: str | None = None,
    ) -> ExportStream:
        """Open a stream over the Parquet files in ``exports_dir``, defaulting to those of the ``web_sessions`` table.

        A directory is read in place, however many files it holds. A single file cannot be streamed, so its rows are
        copied to a replay directory. The checkpoint is bound to one source; using it with another raises an error.
        """
        spark = tables.spark
        stream_dir = f"{store.root}/streams/{name}"
        schema = create_empty_df(spark, SCHEMAS["web_sessions"]).select(*columns).schema
        input_path = source = exports_dir or tables.path("web_sessions")
        _bind_checkpoint_to_source(spark, stream_dir, source)
        if FileSystem(spark, stream_dir).exists(
            f"{stream_dir}/replay"
        ) or not FileSystem(spark, source).is_folder(source):
            input_path = f"{stream_dir}/replay"
            _copy_new_rows(spark, source, input_path, schema)
            input_path += "/*"
        n_files = (
            FileSystem(spark, input_path).summary(input_path.removesuffix("/*")).n_files
        )
        files_per_batch = min(max(n_files // REPLAY_BATCHES, 1), MAX_FILES_PER_BATCH)
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return cls(store, name, reader.parquet(input_path))

    def run(self, process_batch: Callable[[MicroBatch], None]) -> None:
        """Process all pending exports in micro-batches, then stop."""
        query = (
            self.rows.writeStream.foreachBatch(
                lambda df, batch_id: process_batch(MicroBatch(self.store, df, batch_id))
            )
            .option(
                "checkpointLocation", f"{self.store.root}/streams/{self.name}/progress"
            )
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.store.exists(
            self.name
        ):  # No data has arrived yet, so initialise empty tables
            process_batch(
                MicroBatch(
                    self.store, create_empty_df(self.store.spark, self.rows.schema), -1
                )
            )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes.

    A write is skipped if the dataset has already committed this batch. Each write also expires this run's stale files.
    """

    store: DatasetStore
    rows: DataFrame
    number: int

    @property
    def notes(self) -> dict[str, int]:
        return {"batch": self.number}

    def is_new_to(self, dataset: str) -> bool:
        return self.store.notes(dataset).get("batch", -math.inf) < self.number

    def merge(
        self,
        dataset: str,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        period: Column | None = None,
    ) -> None:
        if self.is_new_to(dataset):
            self.store.merge(
                dataset, updates_df, combine, period=period, notes=self.notes
            )
            self.store.expire(dataset)

    def accumulate(
        self,
        dataset: str,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        if self.is_new_to(dataset):
            self.store.accumulate(dataset, updates_df, combine, notes=self.notes)
            self.store.expire(dataset)


def _bind_checkpoint_to_source(
    spark: SparkSession, stream_dir: str, source: str
) -> None:
    filesystem = FileSystem(spark, stream_dir)
    source = FileSystem(spark, source).absolute(source)
    if not filesystem.exists(f"{stream_dir}/source"):
        filesystem.create(
            temp_path := f"{stream_dir}/source-{uuid.uuid4().hex}", source
        )
        filesystem.rename(temp_path, f"{stream_dir}/source")
    if (bound_source := filesystem.first_line(f"{stream_dir}/source")) != source:
        raise ValueError(
            f"the progress in {stream_dir} is that of {bound_source}, not of {source}"
        )


def _copy_new_rows(
    spark: SparkSession, source: str, replay_dir: str, schema: StructType
) -> None:
    """Copy new source rows to several files in a replay subdirectory named after the source's current fingerprint."""
    filesystem = FileSystem(spark, replay_dir)
    fingerprint = "-".join(map(str, FileSystem(spark, source).summary(source)))
    if filesystem.exists(target_dir := f"{replay_dir}/{fingerprint}"):
        return
    df = spark.read.schema(schema).parquet(source)
    if filesystem.names(replay_dir):
        copied_df = spark.read.schema(schema).parquet(f"{replay_dir}/*")
        if not copied_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"{source} has lost rows that were streamed already; a stream's source may only grow"
            )
        df = df.exceptAll(copied_df)
    staging_dir = f"{replay_dir}-{uuid.uuid4().hex}"
    rows_per_batch = df.count() / REPLAY_BATCHES
    files_per_batch = min(
        rows_per_batch // MIN_FILE_ROWS + 1, spark.sparkContext.defaultParallelism
    )
    df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
    ).parquet(staging_dir)
    filesystem.rename(staging_dir, target_dir)
