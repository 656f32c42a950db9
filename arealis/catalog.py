"""Registry of job entry points, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from arealis.plans import rebuild
from arealis.plans.boundaries import jobs as boundaries
from arealis.plans.catchments import jobs as catchments
from arealis.plans.census import jobs as census
from arealis.plans.postcodes import jobs as postcodes
from arealis.plans.segments import jobs as segments
from arealis.plans.traffic import jobs as traffic
from arealis.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        rebuild,
        census,
        boundaries,
        postcodes,
        traffic,
        catchments,
        segments,
        streaming,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
