"""Coordinate reference systems (CRS). Geometry columns store their SRID in column metadata, which Parquet preserves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

BNG_SRID = 27700
WGS84_SRID = 4326

# Precision grid steps per coordinate unit, used to compute edge intersections. A step is about 0.1 micrometres in both CRSs.
_PRECISION_SCALES = {BNG_SRID: 1e7, WGS84_SRID: 1e12}


class CoordinateSystemError(ValueError):
    """Raised when a CRS is missing or unsupported, or when two CRSs do not match."""


def alias_with_srid(geometry: Column, name: str, srid: int) -> Column:
    return geometry.alias(name, metadata={"srid": srid})


def with_srid(df: DataFrame, srid: int, column: str = "geom") -> DataFrame:
    """Set the SRID in a column's metadata without reprojecting its coordinates."""
    return df.withMetadata(column, {"srid": srid})


def get_srid(df: DataFrame, column: str = "geom") -> int:
    srid = df.schema[column].metadata.get("srid")
    if srid not in _PRECISION_SCALES:
        raise CoordinateSystemError(
            f"column {column} is in {srid or 'no declared system'}, not {BNG_SRID} or {WGS84_SRID}"
        )
    return srid


def require_same_srid(left_srid: int, right_srid: int) -> int:
    if left_srid != right_srid:
        raise CoordinateSystemError(
            f"cannot match EPSG:{left_srid} with EPSG:{right_srid}; reproject one layer first"
        )
    return left_srid


def get_precision_scale(srid: int) -> float:
    return _PRECISION_SCALES[srid]


def get_boundary_tolerance(srid: int) -> float:
    """Return the distance in CRS units (about a micrometre) within which a point is considered to be on an edge."""
    return 10 / _PRECISION_SCALES[srid]
