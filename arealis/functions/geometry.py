"""Measurements and spatial predicates for geometry columns, which are passed by name.

* ``geom``: a multipolygon, nested as polygons, closed rings (shell first) and vertices. It uses the even-odd fill rule.
* ``edges``: directed edges forming closed loops. In an *outline*, edges do not cross and have the interior on their left.
* ``box``: a bounding box, defined by its lower-left and upper-right corners.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from arealis.functions.crs import WGS84_SRID
from arealis.kernels.projection import WGS84_AXES

POINT = "struct<x:double,y:double>"
GEOM = f"array<array<array<{POINT}>>>"
EDGES = "array<struct<x0:double,y0:double,x1:double,y1:double,seam:boolean>>"
BOX = "struct<x0:double,y0:double,x1:double,y1:double>"

_Z_ORDER_MAX_COORD = (1 << 31) - 1
_EDGE_LENGTH = "sqrt(pow(e.x1 - e.x0, 2) + pow(e.y1 - e.y0, 2))"

# (node, weight) pairs for three-point Gauss-Legendre quadrature on [0, 1].
_QUADRATURE = (
    (0.5 - math.sqrt(0.15), 5 / 18),
    (0.5, 8 / 18),
    (0.5 + math.sqrt(0.15), 5 / 18),
)


class Box(NamedTuple):
    x0: float
    y0: float
    x1: float
    y1: float

    @property
    def longer_side(self) -> float:
        return max(self.x1 - self.x0, self.y1 - self.y0)

    @property
    def corners(self) -> list[tuple[float, float]]:
        return [
            (self.x0, self.y0),
            (self.x1, self.y0),
            (self.x1, self.y1),
            (self.x0, self.y1),
        ]

    def widened(self, margin: float) -> Box:
        return Box(
            self.x0 - margin, self.y0 - margin, self.x1 + margin, self.y1 + margin
        )


def has_valid_coordinates(x: Column, y: Column) -> Column:
    """Return true if at least one coordinate is non-null and non-zero; otherwise the location is unknown."""
    return (x != 0) | (y != 0)


def line_wkt(points: str) -> Column:
    return expr(f"concat('LINESTRING (', {_points_wkt_sql(points)}, ')')")


def polygon_wkt(polygon: str) -> Column:
    return expr(f"concat('POLYGON ', {_rings_wkt_sql(polygon)})")


def multipolygon_wkt(geom: str = "geom") -> Column:
    """Format a geometry as a WKT multipolygon, or return null if it is empty."""
    polygons_sql = f"array_join(transform({geom}, p -> {_rings_wkt_sql('p')}), ', ')"
    return expr(
        f"if(size({geom}) > 0, concat('MULTIPOLYGON (', {polygons_sql}, ')'), null)"
    )


def _rings_wkt_sql(polygon: str) -> str:
    return f"concat('((', array_join(transform({polygon}, r -> {_points_wkt_sql('r')}), '), ('), '))')"


def _points_wkt_sql(points: str) -> str:
    return f"array_join(transform({points}, v -> concat(string(v.x), ' ', string(v.y))), ', ')"


def ring_edges(geom: str = "geom") -> Column:
    """Return the edges of all rings as stored. For a repaired geometry, these form its outline."""
    edge_sql = (
        "named_struct('x0', r[i].x, 'y0', r[i].y, 'x1', v.x, 'y1', v.y, 'seam', false)"
    )
    edges_per_ring_sql = f"transform(flatten({geom}), r -> transform(slice(r, 2, size(r)), (v, i) -> {edge_sql}))"
    return expr(f"coalesce(flatten({edges_per_ring_sql}), cast(array() as {EDGES}))")


def polygon_areas(geom: str = "geom") -> Column:
    """Return the planar area of each polygon in a repaired geometry."""
    trapezoid_area = (
        "((r[i].x - r[0].x) + (r[i - 1].x - r[0].x)) * (r[i].y - r[i - 1].y) / 2"
    )
    ring_area = f"aggregate(sequence(1, size(r) - 1), 0D, (swept, i) -> swept + {trapezoid_area})"
    return expr(
        f"transform({geom}, p -> aggregate(p, 0D, (total, r) -> total + {ring_area}))"
    )


def bounds(xs: str, ys: str, margin: float = 0.0) -> Column:
    """Return the bounding box of the x and y coordinate arrays, padded by ``margin``."""
    return _box(
        f"array_min({xs})",
        f"array_min({ys})",
        f"array_max({xs})",
        f"array_max({ys})",
        margin,
    )


def point_box(x: str, y: str) -> Column:
    return _box(x, y, x, y, 0.0)


def extent(box: str = "box") -> Column:
    """Aggregate function: return the bounding box of all boxes in a group."""
    return _box(
        f"min({box}.x0)", f"min({box}.y0)", f"max({box}.x1)", f"max({box}.y1)", 0.0
    )


def point_extent(point: str = "point") -> Column:
    """Aggregate function: return the bounding box of all points in a group."""
    return _box(
        f"min({point}.x)", f"min({point}.y)", f"max({point}.x)", f"max({point}.y)", 0.0
    )


def _box(x0: str, y0: str, x1: str, y1: str, margin: float) -> Column:
    pad = f"{margin!r}D"
    return expr(
        f"named_struct('x0', {x0} - {pad}, 'y0', {y0} - {pad}, 'x1', {x1} + {pad}, 'y1', {y1} + {pad})"
    )


def z_order_sql(x: str, y: str, bbox: Box) -> str:
    """Build SQL for a point's Z-order (Morton) index within ``bbox``. The index is non-decreasing in x and y."""

    def spread_bits(value: str, low: float, high: float) -> str:
        quantized = f"floor(least(1D, greatest(0D, ({value} - {low!r}D) / {high - low!r}D)) * {_Z_ORDER_MAX_COORD})"
        return f"bigint(conv(bin({quantized}), 4, 10))"  # Parsing binary digits as base 4 interleaves them with zeros

    return (
        f"({spread_bits(x, bbox.x0, bbox.x1)} + 2 * {spread_bits(y, bbox.y0, bbox.y1)})"
    )


def box_outline(box: str) -> Column:
    corners = [
        (f"{box}.{x}", f"{box}.{y}")
        for x, y in (("x0", "y0"), ("x1", "y0"), ("x1", "y1"), ("x0", "y1"))
    ]
    sides = [
        f"named_struct('x0', {x0}, 'y0', {y0}, 'x1', {x1}, 'y1', {y1}, 'seam', false)"
        for (x0, y0), (x1, y1) in zip(corners, corners[1:] + corners[:1])
    ]
    return expr(f"array({', '.join(sides)})")


def total_edge_length(edges: str = "edges") -> Column:
    return expr(_sum_over_edges_sql(edges, _EDGE_LENGTH))


def ground_area(outline: str, srid: int) -> Column:
    """Return the area in square metres: planar for BNG, ellipsoidal for WGS84 with edges linear in longitude/latitude."""
    return expr(
        _sum_over_edges_sql(outline, _geodesic_area_term_sql(f"{outline}[0].x0", srid))
    )


def planar_area(outline: str = "edges") -> Column:
    """Return the area, treating coordinates as Cartesian."""
    return expr(_sum_over_edges_sql(outline, _planar_area_term_sql(f"{outline}[0].x0")))


def centroid(outline: str = "edges") -> Column:
    """Return the planar area-weighted centroid, or null if the outline has no area."""
    x, y = f"{outline}[0].x0", f"{outline}[0].y0"
    moment_x = _sum_over_edges_sql(
        outline,
        f"(e.y1 - e.y0) * (3 * (e.x0 - {x}) * (e.x1 - {x}) + pow(e.x1 - e.x0, 2))",
    )
    moment_y = _sum_over_edges_sql(
        outline,
        f"(e.x0 - e.x1) * (3 * (e.y0 - {y}) * (e.y1 - {y}) + pow(e.y1 - e.y0, 2))",
    )
    area = _sum_over_edges_sql(outline, _planar_area_term_sql(x))
    centroid_sql = f"named_struct('x', {x} + {moment_x} / 6 / {area}, 'y', {y} + {moment_y} / 6 / {area})"
    return expr(f"if({area} > 0, {centroid_sql}, null)")


# The functions below expect one edge per row, in column ``e``. Unlike the higher-order array functions above, they
# support whole-stage code generation, which is why the spatial joins use them.


def edge_geodesic_area(origin_x: str, srid: int) -> Column:
    """Return an edge's contribution to :func:`ground_area`. All edges of an outline must use the same origin."""
    return expr(_geodesic_area_term_sql(origin_x, srid))


def edge_area_minus_buffer(origin_x: str, width: float) -> Column:
    """Return a per-edge term that sums to the outline's planar area minus ``width`` times its perimeter."""
    return expr(f"{_planar_area_term_sql(origin_x)} - {width!r}D * {_EDGE_LENGTH}")


def edge_spans_x(x: str, margin: float) -> Column:
    return expr(
        f"least(e.x0, e.x1) <= {x} + {margin!r}D and greatest(e.x0, e.x1) >= {x} - {margin!r}D"
    )


def edge_crosses_ray(x: str, y: str) -> Column:
    """Test whether the edge crosses a downward ray from the point. An odd crossing count means the point is inside."""
    cross_product = f"({y} - e.y0) * (e.x1 - e.x0) - ({x} - e.x0) * (e.y1 - e.y0)"
    return expr(
        f"(e.x0 > {x}) != (e.x1 > {x}) and ({cross_product}) * (e.x1 - e.x0) > 0"
    )


def edge_distance(x: str, y: str) -> Column:
    dx = "(e.x1 - e.x0)"
    dy = "(e.y1 - e.y0)"
    px = f"({x} - e.x0)"
    py = f"({y} - e.y0)"
    fraction = f"least(1D, greatest(0D, try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})))"
    return expr(
        f"sqrt(pow({px} - {fraction} * {dx}, 2) + pow({py} - {fraction} * {dy}, 2))"
    )


def _planar_area_term_sql(origin_x: str) -> str:
    """Build SQL for the signed area between an edge and the line ``x = origin_x``. A nearby origin limits precision loss."""
    return f"((e.x0 - {origin_x}) + (e.x1 - e.x0) / 2) * (e.y1 - e.y0)"


def _geodesic_area_term_sql(origin_x: str, srid: int) -> str:
    if srid != WGS84_SRID:
        return _planar_area_term_sql(origin_x)
    a, b = WGS84_AXES
    terms = []
    for node, weight in _QUADRATURE:
        width = f"(e.x0 - {origin_x} + {node!r}D * (e.x1 - e.x0))"
        latitude = f"radians(e.y0 + {node!r}D * (e.y1 - e.y0))"
        area_element = f"cos({latitude}) / pow(1 - {1 - (b / a) ** 2!r}D * pow(sin({latitude}), 2), 2)"
        terms.append(f"{weight * math.radians(b) ** 2!r}D * {width} * {area_element}")
    return f"(e.y1 - e.y0) * ({' + '.join(terms)})"


def _sum_over_edges_sql(edges: str, term: str) -> str:
    return f"aggregate({edges}, 0D, (total, e) -> total + {term})"
