-- uses: located_postcodes, grid_in_degrees, traffic_locations
WITH points AS (
    SELECT DISTINCT postcode, easting, northing, longitude AS x, latitude AS y
    FROM located_postcodes JOIN grid_in_degrees USING (easting, northing)
), nearest AS (
    SELECT *, (SELECT min(((longitude - x) ^ 2 + (latitude - y) ^ 2, location_id))[2]
               FROM traffic_locations
               WHERE longitude IS NOT NULL AND latitude IS NOT NULL) AS location_id
    FROM points
)
SELECT postcode, easting, northing, location_id, city FROM nearest LEFT JOIN traffic_locations USING (location_id)
