-- uses: harmonised_cells, area_lookup
WITH sums AS (
    SELECT lsoa11cd AS geo_id, name, if(count(value) = count(*), sum(value), NULL) AS value
    FROM harmonised_cells c JOIN (SELECT DISTINCT oa11cd, lsoa11cd FROM area_lookup) ON c.geo_id = oa11cd
    WHERE source IN ('ew2021', 'scotland') AND lsoa11cd IS NOT NULL
    GROUP BY lsoa11cd, name
), wanted AS (
    SELECT geo_id, unnest((SELECT list(DISTINCT name) FROM sums)) AS name FROM (SELECT DISTINCT geo_id FROM sums)
)
SELECT geo_id, name, value FROM wanted LEFT JOIN sums USING (geo_id, name)
