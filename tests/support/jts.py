"""Independent reference geometry engine: the JTS library bundled with Spark, called one geometry at a time."""

import re

import numpy as np

WGS84_A = 6378137.0
WGS84_E2 = 0.0066943799901413165


def parse_wkt_rings(wkt):
    """Parse the rings of a WKT string into arrays of (x, y) coordinates."""
    rings = re.findall(r"\(([^()]+)\)", wkt)
    return [
        np.array(ring.replace(",", " ").split(), float).reshape(-1, 2) for ring in rings
    ]


def geom_to_rings(geom):
    return [
        np.array([(v["x"], v["y"]) for v in ring])
        for polygon in geom or []
        for ring in polygon
    ]


def parts(geometry):
    return [
        geometry.getGeometryN(index)
        for index in range(geometry.getNumGeometries())
        if not geometry.isEmpty()
    ]


def count_holes(geometry):
    return sorted(polygon.getNumInteriorRing() for polygon in parts(geometry))


def contains_point(rings, x, y):
    """Run a point-in-polygon test using the even-odd rule, casting a ray to the east."""
    crossings = 0
    for ring in rings:
        spans_y = (ring[:-1, 1] > y) != (ring[1:, 1] > y)
        (x0, y0), (x1, y1) = ring[:-1][spans_y].T, ring[1:][spans_y].T
        crossings += (x < x0 + (y - y0) * (x1 - x0) / (y1 - y0)).sum()
    return crossings % 2 == 1


def _area_from_equator(latitude):
    sin_lat = np.sin(np.radians(latitude))
    e = np.sqrt(WGS84_E2)
    return (
        WGS84_A**2
        * (1 - WGS84_E2)
        / 2
        * (sin_lat / (1 - WGS84_E2 * sin_lat**2) + np.arctanh(e * sin_lat) / e)
    )


def _format_wkt_coordinates(points):
    return (
        "("
        + ", ".join(f"{x!r} {y!r}" for x, y in np.asarray(points, float).tolist())
        + ")"
    )


class Jts:
    def __init__(self, spark):
        def load_class(name):
            return getattr(spark._jvm, f"org.locationtech.jts.{name}")

        self.read = load_class("io.WKTReader")().read
        self._factory = load_class("geom.GeometryFactory")()
        self._polygonizer = load_class("operation.polygonize.Polygonizer")
        self._polygons = load_class("geom.util.PolygonExtracter").getPolygons
        self._overlay = load_class("operation.overlayng.OverlayNGRobust").overlay
        self._union = load_class("operation.overlayng.OverlayNGRobust").union
        self._fixed_union = load_class("operation.overlayng.UnaryUnionNG").union
        self._precision = load_class("geom.PrecisionModel")
        self._simplify = load_class("simplify.DouglasPeuckerSimplifier").simplify

    def lines(self, rings):
        return self.read(
            f"MULTILINESTRING ({', '.join(map(_format_wkt_coordinates, rings))})"
            if rings
            else "LINESTRING EMPTY"
        )

    def point(self, x, y):
        return self.read(f"POINT {_format_wkt_coordinates([(x, y)])}")

    def polygon(self, vertices):
        return self.read(
            f"POLYGON ({_format_wkt_coordinates([*vertices, vertices[0]])})"
            if len(vertices) > 2
            else "POLYGON EMPTY"
        )

    def even_odd(self, rings):
        """Polygonize the rings and return the union of the faces enclosed by an odd number of them."""
        if len(rings) == 1 and (polygon := self.polygon(rings[0][:-1])).isValid():
            return polygon
        polygonizer = self._polygonizer()
        polygonizer.add(self._union(self.lines(rings)))
        face_points = [
            (face, face.getInteriorPoint())
            for face in polygonizer.getPolygons().toArray()
        ]
        return self.union(
            [
                face
                for face, point in face_points
                if contains_point(rings, point.getX(), point.getY())
            ]
        )

    def union(self, geometries):
        return self._union(list(geometries)) or self.read("POLYGON EMPTY")

    def union_on_grid(self, geometries):
        """Union on a 10 nm precision grid. In floating point, a shared intersection point can leave a sliver hole."""
        return self._fixed_union(list(geometries), self._factory, self._precision(1e8))

    def intersection(self, a, b):
        """Return the polygonal intersection, excluding lines and points where the geometries only touch."""
        return self._factory.buildGeometry(self._polygons(self._overlay(a, b, 1)))

    def symmetric_difference(self, a, b):
        return self._overlay(a, b, 4)

    def ground_area(self, geometry):
        """Return the area in square metres on the WGS84 ellipsoid, using Simpson's rule along each edge."""
        total = 0.0
        for ring in parse_wkt_rings(geometry.norm().toText()):
            x, y = ring.T
            vertex_areas, midpoint_areas = (
                _area_from_equator(lat) - _area_from_equator(y[0])
                for lat in (y, (y[1:] + y[:-1]) / 2)
            )
            total += (
                np.radians(np.diff(x))
                @ (vertex_areas[1:] + 4 * midpoint_areas + vertex_areas[:-1])
                / 6
            )
        return total

    def douglas_peucker_vertices(self, rings, tolerance):
        return sum(
            max(4, self._simplify(self.lines([ring]), tolerance).getNumPoints())
            for ring in rings
        )

    def overlaps(self, left, right):
        """Return the intersections with positive area between two dictionaries of geometries, by key pair."""
        right_keys, (left_boxes, right_boxes) = list(right), (
            np.array([*map(self._box, d.values())]) for d in (left, right)
        )
        intersections = {}
        for (key, geometry), box in zip(left.items(), left_boxes):
            is_candidate = (right_boxes[:, :2] <= box[2:]).all(axis=1) & (
                box[:2] <= right_boxes[:, 2:]
            ).all(axis=1)
            for index in np.flatnonzero(is_candidate):
                if (
                    overlap := self.intersection(geometry, right[right_keys[index]])
                ).getArea() > 0:
                    intersections[key, right_keys[index]] = overlap
        return intersections

    def assert_same_ground(self, wkt, expected, tolerance):
        """Assert that the WKT is a valid geometry whose boundary is, on average, within tolerance of the expected one."""
        actual = self.read(wkt)
        assert actual.isValid(), wkt
        assert (
            self.symmetric_difference(actual, expected).getArea()
            <= tolerance * expected.getLength()
        )
        assert (
            abs(actual.getLength() - expected.getLength())
            <= 1e-4 * expected.getLength() + 1000 * tolerance
        )

    def assert_differs_only_near(self, actual, expected, rings, distance):
        # Split the rings into open lines, because buffering a small closed line produces a spurious hole.
        lines = parts(
            self.lines([line for ring in rings for line in (ring[:-1], ring[-2:])])
        )
        difference = self.symmetric_difference(actual, expected)
        assert difference.isEmpty() or self.union(
            line.buffer(distance, 32) for line in lines
        ).covers(difference)

    def _box(self, geometry):
        if geometry.isEmpty():
            return [np.nan] * 4
        envelope = geometry.getEnvelopeInternal()
        return [
            envelope.getMinX(),
            envelope.getMinY(),
            envelope.getMaxX(),
            envelope.getMaxY(),
        ]
