-- uses: clean_directory
SELECT nullif(regexp_extract(postcode, '^[^0-9]*'), '') AS postcode_area,
       count(DISTINCT postcode) AS n_postcodes, count(DISTINCT postcode) FILTER (doterm IS NULL) AS n_live,
       count(DISTINCT lsoa11cd) AS n_small_areas, count(DISTINCT ladcd) AS n_districts
FROM (SELECT *, nullif(nullif(trim(pcd7, ' '), ''), 'NA') AS postcode FROM clean_directory)
GROUP BY ALL
