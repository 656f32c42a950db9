-- Every postcode position and boundary vertex in WGS84 degrees, by Redfearn's series and the seven-parameter shift.
-- uses: ring_edges
WITH RECURSIVE positions AS (
    SELECT easting, northing FROM postcode_points WHERE easting IS NOT NULL AND northing IS NOT NULL
    UNION SELECT x0, y0 FROM ring_edges WHERE layer <> 'region'
), footpoints AS (
    SELECT *, 6377563.396::DOUBLE AS a, 6356256.909::DOUBLE AS b, 0.9996012717::DOUBLE AS k, (a - b) / (a + b) AS n,
           radians(49) AS origin, radians(49) AS phi, 0 AS step
    FROM positions
    UNION ALL
    SELECT easting, northing, a, b, k, n, origin,
           phi + (northing + 100000 - b * k * (
               (1 + n + 5 / 4 * n ^ 2 + 5 / 4 * n ^ 3) * (phi - origin)
               - (3 * n + 3 * n ^ 2 + 21 / 8 * n ^ 3) * sin(phi - origin) * cos(phi + origin)
               + (15 / 8 * n ^ 2 + 15 / 8 * n ^ 3) * sin(2 * (phi - origin)) * cos(2 * (phi + origin))
               - 35 / 24 * n ^ 3 * sin(3 * (phi - origin)) * cos(3 * (phi + origin))
           )) / (a * k),
           step + 1
    FROM footpoints
    WHERE step < 7
), on_airy AS (
    SELECT easting, northing, a, 1 - (b / a) ^ 2 AS e2, tan(phi) AS t, (1 - e2 * sin(phi) ^ 2) / (1 - e2) AS psi,
           (easting - 400000) * sqrt(1 - e2 * sin(phi) ^ 2) / (a * k) AS d,
           phi - t * psi * (
               d ^ 2 / 2
               - d ^ 4 / 24 * (-4 * psi ^ 2 + 9 * psi * (1 - t ^ 2) + 12 * t ^ 2)
               + d ^ 6 / 720 * (8 * psi ^ 4 * (11 - 24 * t ^ 2) - 12 * psi ^ 3 * (21 - 71 * t ^ 2)
                                + 15 * psi ^ 2 * (15 - 98 * t ^ 2 + 15 * t ^ 4) + 180 * psi * (5 * t ^ 2 - 3 * t ^ 4)
                                + 360 * t ^ 4)
               - d ^ 8 / 40320 * (1385 + 3633 * t ^ 2 + 4095 * t ^ 4 + 1575 * t ^ 6)
           ) AS lat,
           radians(-2) + (
               d
               - d ^ 3 / 6 * (psi + 2 * t ^ 2)
               + d ^ 5 / 120 * (-4 * psi ^ 3 * (1 - 6 * t ^ 2) + psi ^ 2 * (9 - 68 * t ^ 2) + 72 * psi * t ^ 2
                                + 24 * t ^ 4)
               - d ^ 7 / 5040 * (61 + 662 * t ^ 2 + 1320 * t ^ 4 + 720 * t ^ 6)
               + d ^ 9 / 362880 * (1385 + 24568 * t ^ 2 + 83664 * t ^ 4 + 100800 * t ^ 6 + 40320 * t ^ 8)
           ) / cos(phi) AS lon
    FROM footpoints
    WHERE step = 7
), shifted AS (
    SELECT easting, northing, a / sqrt(1 - e2 * sin(lat) ^ 2) * (1 - 20.489e-6) AS nu, radians(1 / 3600) AS arc_second,
           nu * cos(lat) * cos(lon) AS u, nu * cos(lat) * sin(lon) AS v, nu * (1 - e2) * sin(lat) AS w,
           446.448 + u + (0.247 * w - 0.842 * v) * arc_second AS x,
           -125.157 + v + (0.842 * u - 0.150 * w) * arc_second AS y,
           542.060 + w + (0.150 * v - 0.247 * u) * arc_second AS z
    FROM on_airy
), on_wgs84 AS (
    SELECT *, (2 - 1 / 298.257223563) / 298.257223563 AS e2, sqrt(x * x + y * y) AS p, atan2(z, p * (1 - e2)) AS rough,
           atan2(z + e2 * 6378137 * sin(rough) / sqrt(1 - e2 * sin(rough) ^ 2), p) AS better,
           atan2(z + e2 * 6378137 * sin(better) / sqrt(1 - e2 * sin(better) ^ 2), p) AS lat
    FROM shifted
)
SELECT easting, northing, degrees(atan2(y, x)) AS longitude, degrees(lat) AS latitude FROM on_wgs84
