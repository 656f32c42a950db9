-- uses: postcode_nearest_location, census_facts_2011
WITH weights AS (
    SELECT geo_id, location_id, count(*) / sum(count(*)) OVER (PARTITION BY geo_id) AS weight
    FROM postcode_nearest_location
    JOIN (SELECT DISTINCT pcd7, trim(lsoa11cd, ' ') AS geo_id FROM postcode_directory) ON pcd7 = postcode
    WHERE location_id IS NOT NULL
    GROUP BY geo_id, location_id
)
SELECT location_id, name, if(count(value) = count(*), sum(value * weight), NULL) AS value
FROM weights JOIN census_facts_2011 USING (geo_id)
GROUP BY location_id, name
