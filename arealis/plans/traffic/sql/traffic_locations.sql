-- uses: located_places
SELECT row_number() OVER (ORDER BY p.city, p.latitude, p.longitude) AS location_id, city, y AS latitude, x AS longitude
FROM located_places p
