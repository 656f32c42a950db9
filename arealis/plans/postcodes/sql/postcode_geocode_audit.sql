-- uses: clean_directory, postcodes_in_areas
WITH live AS (
    SELECT DISTINCT pcd7, lsoa11cd, ladcd FROM clean_directory WHERE doterm IS NULL
), judged AS (
    SELECT ladcd, CASE WHEN NOT EXISTS (FROM postcodes_in_areas WHERE postcode = pcd7) THEN 'no_point'
                       WHEN EXISTS (FROM postcodes_in_areas WHERE postcode = pcd7 AND geo_id = lsoa11cd) THEN 'agrees'
                       WHEN EXISTS (FROM postcodes_in_areas WHERE postcode = pcd7 AND geo_id NOTNULL) THEN 'elsewhere'
                       ELSE 'outside' END AS status
    FROM live
)
SELECT ladcd, status, count(*) AS n_postcodes FROM judged GROUP BY ALL
