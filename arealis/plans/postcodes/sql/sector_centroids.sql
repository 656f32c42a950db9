-- uses: postcode_points_load
SELECT post_sector, count(*) AS n_points, avg(longitude) AS longitude, avg(latitude) AS latitude
FROM (SELECT DISTINCT post_sector, longitude, latitude FROM postcode_points_load)
GROUP BY post_sector
