SELECT postcode, postcode[:-3] AS post_sector, easting, northing
FROM postcode_points
WHERE easting IS NOT NULL AND northing IS NOT NULL AND NOT (easting = 0 AND northing = 0)
