"""Staging tables in the cluster's shared directory, which truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from arealis.runtime import materialise, materialise_with_metrics

STAGING_CONF = {
    # Upstream shuffle files are as large as the corpus and are never read again once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stage(df: DataFrame) -> DataFrame:
    """Writes rows under ``spark.checkpoint.dir``, frees the shuffle files that made them, and reads them back."""
    with _use_staging_conf(df.sparkSession):
        return materialise(df)


def stage_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`stage`, but also compute the given aggregates in the same pass."""
    with _use_staging_conf(df.sparkSession):
        return materialise_with_metrics(df, **aggregates)


def stage_in_waves(build_wave: Callable[[int], DataFrame], waves: int) -> DataFrame:
    """Stage a table in sequential waves, so that only one wave's shuffle files are on disk at a time."""
    return reduce(DataFrame.union, [stage(build_wave(wave)) for wave in range(waves)])


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _use_staging_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in STAGING_CONF}
    try:
        for name, value in STAGING_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
