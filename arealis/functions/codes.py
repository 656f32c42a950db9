"""Column expressions for parsing postcodes, area codes and census file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    regexp_substr,
    rtrim,
    substring,
    substring_index,
)


def postcode_area(postcode: Column | str) -> Column:
    """Extract the leading non-digits (``QX`` from ``QX1 2AB``), or null if there are none."""
    return regexp_substr(postcode, lit("^[^0-9]+"))


def postcode_district(postcode: Column | str) -> Column:
    """Extract the outward code of a seven-character postcode (``QX1`` from ``QX1 2AB``)."""
    return rtrim(substring(postcode, 1, 4))


def postcode_sector(postcode: Column | str) -> Column:
    """Extract the sector by dropping the last two characters (``QX1 2`` from ``QX1 2AB``)."""
    return left(postcode, length(postcode) - 2)


def country(area_code: Column | str) -> Column:
    """Extract the country prefix of an area code: E, W, S or N."""
    return substring(area_code, 1, 1)


def table_code(path: Column | str) -> Column:
    """Extract the leading two uppercase letters and three digits of a census file's basename, or null if absent."""
    return regexp_substr(substring_index(path, "/", -1), lit("^[A-Z]{2}[0-9]{3}"))
