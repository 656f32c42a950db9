"""Helpers for building small geometries and layers in tests."""

import numpy as np
import pyarrow as pa

from arealis.functions.crs import BNG_SRID, with_srid
from arealis.functions.geometry import GEOM
from arealis.operators.spatial.layers import points_layer

ARROW_GEOM = pa.list_(
    pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))
)


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]


def random_ring(rng, x, y, radius, n_vertices):
    """Generate a ring around a point with a random radius at each vertex."""
    directions = np.exp(2j * np.pi * np.arange(n_vertices) / n_vertices)
    ring = x + 1j * y + radius * rng.uniform(0.6, 1, n_vertices) * directions
    return [(round(z.real, 1), round(z.imag, 1)) for z in ring]


def geom(rings):
    """Build a single-polygon ``geom`` value from open rings. Null or empty input is returned unchanged."""
    if not rings:
        return rings
    return [
        [
            [{"x": float(x), "y": float(y)} for x, y in [*ring, ring[0]]]
            for ring in rings
        ]
    ]


def close_rings(rings):
    return [np.array([*ring, ring[0]], float) for ring in rings or []]


def text_of(shape):
    """Convert a ``geom`` value to WKT."""
    polygons = [
        ", ".join(
            f"({', '.join(f'{v['x']!r} {v['y']!r}' for v in ring)})" for ring in p
        )
        for p in shape
    ]
    return (
        f"MULTIPOLYGON ({', '.join(f'({polygon})' for polygon in polygons)})"
        if shape
        else "MULTIPOLYGON EMPTY"
    )


def layer(spark, key_column, shapes, srid=BNG_SRID):
    """Create a polygon layer from a dictionary that maps keys to lists of rings."""
    table = pa.table(
        {
            key_column: pa.array(shapes, pa.string()),
            "geom": pa.array(map(geom, shapes.values()), ARROW_GEOM),
        }
    )
    return with_srid(
        spark.createDataFrame(table, f"{key_column} string, geom {GEOM}"), srid
    )


def points(spark, key_column, coordinates, srid=BNG_SRID):
    """Create a point layer keyed by each point's index."""
    xs, ys = (
        pa.array([point[axis] for point in coordinates], pa.float64())
        for axis in (0, 1)
    )
    table = pa.table({key_column: np.arange(len(coordinates)), "x": xs, "y": ys})
    return points_layer(spark.createDataFrame(table), "x", "y", srid).drop("x", "y")
