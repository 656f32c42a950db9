-- uses: located_postcodes, grid_in_degrees
SELECT postcode, post_sector, longitude, latitude FROM located_postcodes JOIN grid_in_degrees USING (easting, northing)
