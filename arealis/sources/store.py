"""Versioned storage for the named datasets that jobs pass to one another."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from arealis.runtime import (
    collect_bounded,
    create_empty_df,
    new_scratch_path,
    unmarked_writer,
)
from arealis.sources.csv import write_csv
from arealis.sources.files import FileSystem

MAX_PERIODS_PER_WRITE = 100_000

_PERIOD_COLUMN = "stored_period"


class DatasetStore:
    """A directory of named, versioned Parquet datasets.

    Every write goes to a new subdirectory and is committed atomically by publishing a small version manifest that lists
    it. Partial writes are therefore never visible, and readers of the previous version are unaffected. Writes never
    delete data. The manifest also holds commit metadata (``notes``), such as the deliveries applied so far, so the
    metadata changes atomically with the data.

    A growing dataset can be partitioned by ``period``, a non-null date, so that an update rewrites only the affected
    partitions. Concurrent writers to the same dataset are not supported.

    If ``root`` is omitted, the store uses a new scratch directory that lasts for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "datasets")
        )
        self._files = FileSystem(spark, self.root)
        self._numbers: dict[str, int] = {}
        self._written: dict[str, set[str]] = defaultdict(set)

    def exists(self, name: str) -> bool:
        return self._latest_number(name) > 0

    def notes(self, name: str) -> dict[str, Any]:
        return self._version(name).get("notes", {})

    def load(self, name: str, periods: Iterable[str] | None = None) -> DataFrame:
        manifest = self._version(name)
        if not manifest:
            raise FileNotFoundError(f"no dataset named {name} in {self.root}")
        return self._read(name, manifest, periods)

    def save(
        self,
        name: str,
        df: DataFrame,
        *,
        replace: bool = True,
        notes: dict | None = None,
    ) -> DataFrame:
        """Write ``df`` as the full contents of the dataset and return it as read back from storage."""
        if not replace:
            self.require_absent(name)
        return self._read(
            name, self._commit(name, df, self._write(name, df, None), notes), None
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        *,
        period: Column | None = None,
        notes: dict | None = None,
    ) -> None:
        partition_dirs = self._version(name).get("folders", {})
        for key, new_dirs in self._write(name, df, period).items():
            partition_dirs.setdefault(key, []).extend(new_dirs)
        self._commit(name, df, partition_dirs, notes)

    def merge(
        self,
        name: str,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        *,
        period: Column | None = None,
        periods: Collection[str] | None = None,
        notes: dict | None = None,
    ) -> None:
        """Overwrite partitions with the result of applying ``combine`` to the union of their rows and ``updates_df``.

        ``periods`` selects the partitions and defaults to those present in ``updates_df``. Rows that were stored
        unpartitioned may belong to any period, so they are always included.
        """
        manifest, unchanged_dirs = self._version(name), {}
        if manifest:
            periods = {
                "",
                *(_collect_periods(updates_df, period) if periods is None else periods),
            }
            updates_df = updates_df.unionByName(self._read(name, manifest, periods))
            unchanged_dirs = {
                key: dirs
                for key, dirs in manifest["folders"].items()
                if key not in periods
            }
        merged_df = combine(updates_df)
        self._commit(
            name,
            merged_df,
            unchanged_dirs | self._write(name, merged_df, period),
            notes,
        )

    def accumulate(
        self,
        name: str,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        *,
        notes: dict | None = None,
    ) -> None:
        """Append partial aggregates to a dataset that is too large to rewrite on every update.

        Readers must apply ``combine`` to get the final totals. A directory is compacted with all newer ones once their
        total size exceeds its own, so the directory count and the write amplification grow only logarithmically with
        the size of the dataset.
        """
        manifest = self._version(name)
        data_dirs = manifest.get("folders", {}).get("", [])
        sizes = [
            self._files.summary(f"{self.root}/{name}/{data_dir}").n_bytes
            for data_dir in data_dirs
        ]
        n_unchanged = next(
            (i for i, size in enumerate(sizes) if size < sum(sizes[i + 1 :])),
            len(sizes),
        )
        if dirs_to_compact := data_dirs[n_unchanged:]:
            updates_df = updates_df.unionByName(
                self._read(name, manifest | {"folders": {"": dirs_to_compact}}, None)
            )
        merged_df = combine(updates_df)
        self._commit(
            name,
            merged_df,
            {"": data_dirs[:n_unchanged] + self._write(name, merged_df, None)[""]},
            notes,
        )

    def load_alongside(
        self, name: str, df: DataFrame, period: Column | None = None
    ) -> DataFrame:
        """Load the stored partitions that ``df`` overlaps, or an empty DataFrame if the dataset does not exist yet."""
        if not (manifest := self._version(name)):
            return df.limit(0)
        return self._read(
            name, manifest, None if period is None else _collect_periods(df, period)
        )

    def expire(self, name: str, keep: int = 2) -> list[str]:
        """Delete the directories written by this instance that none of the latest ``keep`` versions references.

        Orphaned directories from earlier runs are not deleted. Their paths are returned for external cleanup.
        """
        latest = self._latest_number(name)
        dataset_dir = f"{self.root}/{name}"
        manifests = [
            self._version(name, version)
            for version in range(latest, max(latest - max(keep, 1), 0), -1)
        ]
        referenced = {
            path.partition("/")[0]
            for m in manifests
            for dirs in m["folders"].values()
            for path in dirs
        }
        for data_dir in self._written[name] - referenced:
            self._files.remove(f"{dataset_dir}/{data_dir}")
        self._written[name] &= referenced
        return [
            f"{dataset_dir}/{d}"
            for d in self._files.names(dataset_dir)
            if d.startswith("data-") and d not in referenced
        ]

    def export_csv(self, name: str, df: DataFrame) -> str:
        """Export ``df`` as CSV, with a header and null as NA, to the next numbered directory under ``exports/name``."""
        parent_dir = f"{self.root}/exports/{name}"
        existing_ids = [
            int(entry) for entry in self._files.names(parent_dir) if entry.isdigit()
        ]
        export_dir = f"{parent_dir}/{max(existing_ids, default=0) + 1:06d}"
        write_csv(df, export_dir)
        return export_dir

    def require_absent(self, name: str) -> None:
        if self.exists(name):
            raise FileExistsError(f"dataset {name} already exists in {self.root}")

    def _write(
        self, name: str, df: DataFrame, period: Column | None
    ) -> dict[str, list[str]]:
        data_dir = f"data-{uuid.uuid4().hex}"
        path = f"{self.root}/{name}/{data_dir}"
        self._written[name].add(data_dir)
        if period is None:
            unmarked_writer(df).parquet(path)
            return {"": [data_dir]}
        unmarked_writer(df.withColumn(_PERIOD_COLUMN, period)).partitionBy(
            _PERIOD_COLUMN
        ).parquet(path)
        written_partitions = [
            entry
            for entry in self._files.names(path)
            if entry.startswith(_PERIOD_COLUMN)
        ]
        return {
            entry.partition("=")[2]: [f"{data_dir}/{entry}"]
            for entry in written_partitions
        }

    def _read(
        self, name: str, manifest: dict, periods: Iterable[str] | None
    ) -> DataFrame:
        partition_dirs = manifest["folders"]
        partition_keys = partition_dirs if periods is None else periods
        paths = [
            f"{self.root}/{name}/{data_dir}"
            for key in partition_keys
            for data_dir in partition_dirs.get(key, [])
        ]
        schema = StructType.fromJson(manifest["schema"])
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _commit(
        self,
        name: str,
        df: DataFrame,
        partition_dirs: dict[str, list[str]],
        notes: dict | None,
    ) -> dict:
        manifest = {
            "schema": df.schema.jsonValue(),
            "folders": partition_dirs,
            "notes": notes or {},
        }
        temp_path = f"{self.root}/{name}/versions/{uuid.uuid4().hex}.draft"
        self._files.create(temp_path, json.dumps(manifest))
        self._files.rename(
            temp_path, self._version_path(name, self._latest_number(name) + 1)
        )
        return manifest

    def _version(self, name: str, version: int | None = None) -> dict:
        version = version or self._latest_number(name)
        return (
            json.loads(self._files.first_line(self._version_path(name, version)))
            if version
            else {}
        )

    def _latest_number(self, name: str) -> int:
        """Return the latest version number. The first call lists the manifests; later calls probe for newer ones."""
        if (version := self._numbers.get(name)) is None:
            entries = self._files.names(f"{self.root}/{name}/versions")
            version = max(
                (
                    int(entry.removesuffix(".json"))
                    for entry in entries
                    if entry.endswith(".json")
                ),
                default=0,
            )
        while self._files.exists(self._version_path(name, version + 1)):
            version += 1
        self._numbers[name] = version
        return version

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/versions/{version:06d}.json"


def _collect_periods(df: DataFrame, period: Column | None) -> list[str]:
    if period is None:
        return [""]
    distinct_periods = collect_bounded(
        df.select(period).distinct(), MAX_PERIODS_PER_WRITE, "periods in one update"
    )
    return [str(day) for day in distinct_periods.column(0).to_pylist()]
