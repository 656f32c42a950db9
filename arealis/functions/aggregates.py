"""Aggregate functions missing from Spark. Like the built-ins, they support map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when


def strict_sum(value: Column | str) -> Column:
    """Return the sum, or null if any input is null, so that missing counts are never treated as zero."""
    return when(count(value) == count("*"), F.sum(value))


def exact_mean(value: Column) -> Column:
    """Return the mean of coordinate values, summed as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(28,18)")).cast("double") / count(value)
