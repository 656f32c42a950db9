-- uses: census_facts_2021, area_lookup
WITH parents AS (
    SELECT 'msoa' AS level, lsoa11cd AS geo_id, msoa11cd AS parent_id FROM area_lookup
    UNION SELECT 'lad', lsoa11cd, ladcd FROM area_lookup
    UNION SELECT 'country', geo_id, geo_id[1] FROM census_facts_2021
)
SELECT level, parent_id, name, count(*) AS n_areas, if(count(value) = count(*), sum(value), NULL) AS value
FROM census_facts_2021 JOIN parents USING (geo_id)
WHERE parent_id IS NOT NULL
GROUP BY level, parent_id, name
