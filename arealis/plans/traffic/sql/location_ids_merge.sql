-- uses: located_places
SELECT row_number() OVER (ORDER BY added_in, city, latitude, longitude) AS location_id,
       city, latitude, longitude, added_in
FROM located_places
