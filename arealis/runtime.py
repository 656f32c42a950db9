"""Runtime helpers for materialising intermediate results, bounding collects and tuning parallelism."""

from __future__ import annotations

import functools
import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import array, broadcast, count, explode
from pyspark.sql.types import StructType

from arealis.sources.files import FileSystem

MAX_BROADCAST_BYTES = 16 << 20
MIN_TASK_BYTES = 128 << 10
SPLIT_BYTES = 16 << 20
MIN_TASK_VALUES = 50_000
MAX_TASK_VALUES = 4_000_000

_scratch_dirs: dict[tuple[str, str], str] = {}
_scratch_lock = threading.Lock()
_active_workspace: ContextVar[str | None] = ContextVar("open_workspace", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path in a folder of this application's own under ``spark.checkpoint.dir``, removed when it exits."""
    with _scratch_lock:
        root = _get_scratch_root(spark)
        key = (spark.sparkContext.applicationId, root)
        if key not in _scratch_dirs:
            folder = f"{root.rstrip('/')}/arealis-{uuid.uuid4().hex}"
            FileSystem(spark, folder).make_temporary_folder(folder)
            _scratch_dirs[key] = folder
    return (
        f"{_active_workspace.get() or _scratch_dirs[key]}/{prefix}-{uuid.uuid4().hex}"
    )


class ScratchWorkspace:
    """A scratch subdirectory that a long-running job can delete early, once its tables are no longer needed."""

    def __init__(self, spark: SparkSession):
        self._folder = new_scratch_path(spark, "workspace")
        self._files = FileSystem(spark, self._folder)

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Place the current thread's new scratch paths in this workspace while the context is active."""
        token = _active_workspace.set(self._folder)
        try:
            yield
        finally:
            _active_workspace.reset(token)

    def release(self) -> None:
        self._files.remove(self._folder)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    This computes the result once, protects it from executor loss, truncates its lineage, and gives the optimiser
    size statistics.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    unmarked_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def unmarked_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that skips the ``_SUCCESS`` marker, for output that is only read after the write returns."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)


def materialise_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialise`, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    materialised_df = materialise(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialised_df, observation.get


def materialise_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    materialised_df, metrics = materialise_with_metrics(rows, n=count("*"))
    return materialised_df, metrics["n"]


def materialise_lookup(rows: DataFrame) -> DataFrame:
    """Materialise a lookup table for a join with a much larger table, adding a broadcast hint if it is small enough."""
    lookup_df = materialise(rows)
    return (
        broadcast(lookup_df)
        if estimate_scan_bytes(lookup_df) <= MAX_BROADCAST_BYTES
        else lookup_df
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small result, such as variable names, to the driver. Raise rather than truncate above ``limit``."""
    table = rows.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return table


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in an optimisation barrier so that it is evaluated once per row.

    Otherwise the optimiser inlines it into every filter on its result and pushes those filters below aggregates.
    """
    return explode(array(expr))


def estimate_scan_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for a scan: its file size, scaled for column pruning."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan to use idle cores for expensive per-row work, unless it is tiny or has enough splits."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_scan_bytes(df)
    n_partitions = min(n_cores, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < n_cores * SPLIT_BYTES
        else df
    )


def repartition_by_size(
    rows: DataFrame, n_values: int, *keys: str, by_range: bool = False
) -> DataFrame:
    """Repartition by keys with small groups, scaling the partition count with the data to bound partition size.

    ``n_values`` is the approximate total number of field values. Downstream aggregations within the keys need no
    further shuffle. This suits aggregations that barely reduce the row count and would otherwise fill memory and spill.
    """
    min_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, n_values // MIN_TASK_VALUES
    )
    n_partitions = max(math.ceil(n_values / MAX_TASK_VALUES), min_partitions, 1)
    return (
        rows.repartitionByRange(n_partitions, *keys)
        if by_range
        else rows.repartition(n_partitions, *keys)
    )


def get_task_count(spark: SparkSession) -> int:
    """Return a task count for compute-heavy work on small inputs, which AQE would coalesce into too few partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in a thread pool to improve cluster utilisation, and return their results in order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def memoise_step[T](step: Callable[[], T]) -> Callable[[], T]:
    """Memoise a step in a thread-safe way. The first caller runs it, and the others block until the result is ready."""
    lock = threading.Lock()
    cached_step = functools.cache(step)

    def wrapper() -> T:
        with lock:
            return cached_step()

    return wrapper
