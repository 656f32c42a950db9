"""Reprojects British National Grid (EPSG:27700) coordinates to WGS84 longitude and latitude (EPSG:4326)."""

from __future__ import annotations

import numpy as np

# Semi-major and semi-minor axes in metres.
AIRY_1830_AXES = (6377563.396, 6356256.909)
WGS84_AXES = (6378137.0, 6378137.0 * (1 - 1 / 298.257223563))

# Transverse Mercator parameters: scale factor on the central meridian, and the true origin in degrees and in metres.
BNG_SCALE_FACTOR = 0.9996012717
ORIGIN_LONGITUDE, ORIGIN_LATITUDE = -2.0, 49.0
ORIGIN_EASTING = 400000.0
ORIGIN_NORTHING = -100000.0

# Seven-parameter Helmert transformation to WGS84, in the position-vector convention.
HELMERT_TRANSLATION_METRES = (446.448, -125.157, 542.060)
HELMERT_ROTATION_ARC_SECONDS = (0.150, 0.247, 0.842)
HELMERT_SCALE_PPM = -20.489


def bng_to_wgs84(points: np.ndarray) -> np.ndarray:
    x, y, z = _geodetic_to_geocentric(*_inverse_transverse_mercator(points))
    (tx, ty, tz), (rx, ry, rz) = HELMERT_TRANSLATION_METRES, np.radians(
        np.array(HELMERT_ROTATION_ARC_SECONDS) / 3600
    )
    scale = 1 + HELMERT_SCALE_PPM * 1e-6
    longitude, latitude = _geocentric_to_geodetic(
        tx + scale * (x - rz * y + ry * z),
        ty + scale * (rz * x + y - rx * z),
        tz + scale * (rx * y - ry * x + z),
    )
    return np.degrees(longitude) + 1j * np.degrees(latitude)


def _inverse_transverse_mercator(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert grid coordinates to longitude and latitude in radians on the Airy 1830 ellipsoid.

    Uses Krueger's series to fourth order in the third flattening (Karney 2011).
    """
    a, b = AIRY_1830_AXES
    n = (a - b) / (a + b)
    radius = BNG_SCALE_FACTOR * a / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    to_rectifying = (
        -3 * n / 2 + 9 * n**3 / 16,
        15 * n**2 / 16 - 15 * n**4 / 32,
        -35 * n**3 / 48,
        315 * n**4 / 512,
    )
    to_sphere = (
        -n / 2 + 2 * n**2 / 3 - 37 * n**3 / 96 + n**4 / 360,
        -(n**2) / 48 - n**3 / 15 + 437 * n**4 / 1440,
        -17 * n**3 / 480 + 37 * n**4 / 840,
        -4397 * n**4 / 161280,
    )
    to_geodetic = (
        2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45,
        7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45,
        56 * n**3 / 15 - 136 * n**4 / 35,
        4279 * n**4 / 630,
    )
    plane = (
        (points.imag - ORIGIN_NORTHING) + 1j * (points.real - ORIGIN_EASTING)
    ) / radius
    sphere = _add_sine_series(
        plane + _add_sine_series(np.radians(ORIGIN_LATITUDE), to_rectifying), to_sphere
    )
    longitude = np.radians(ORIGIN_LONGITUDE) + np.arctan2(
        np.sinh(sphere.imag), np.cos(sphere.real)
    )
    return longitude, _add_sine_series(
        np.arcsin(np.sin(sphere.real) / np.cosh(sphere.imag)), to_geodetic
    )


def _add_sine_series(angle: np.ndarray, coefficients: tuple[float, ...]) -> np.ndarray:
    """Evaluate ``angle + c1 sin(2 angle) + c2 sin(4 angle) + ...`` by Clenshaw summation."""
    twice_cosine = 2 * np.cos(2 * angle)
    current = 0.0
    previous = 0.0
    for coefficient in reversed(coefficients):
        current, previous = coefficient + twice_cosine * current - previous, current
    return angle + current * np.sin(2 * angle)


def _geodetic_to_geocentric(
    longitude: np.ndarray, latitude: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    a, b = AIRY_1830_AXES
    cosine, sine = np.cos(latitude), np.sin(latitude)
    norm = np.hypot(a * cosine, b * sine)
    axis_distance = a * a * cosine / norm
    return (
        axis_distance * np.cos(longitude),
        axis_distance * np.sin(longitude),
        b * b * sine / norm,
    )


def _geocentric_to_geodetic(
    x: np.ndarray, y: np.ndarray, z: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert to WGS84 longitude and latitude with Bowring's formula, accurate to rounding error near the surface."""
    a, b = WGS84_AXES
    axis_distance = np.hypot(x, y)
    reduced_lat = np.arctan2(a * z, b * axis_distance)
    numerator = z + (a * a - b * b) / b * np.sin(reduced_lat) ** 3
    return np.arctan2(y, x), np.arctan2(
        numerator, axis_distance - (a * a - b * b) / a * np.cos(reduced_lat) ** 3
    )
