-- uses: harmonised_cells, area_lookup
WITH stack AS (
    SELECT geo_id, name, value FROM harmonised_cells WHERE source = 'ew2011'
    UNION ALL
    SELECT lsoa11cd, name, if(count(value) = count(*), sum(value), NULL)
    FROM harmonised_cells JOIN (SELECT DISTINCT oa11cd, lsoa11cd FROM area_lookup) ON geo_id = oa11cd
    WHERE source = 'scotland' AND lsoa11cd IS NOT NULL
    GROUP BY lsoa11cd, name
), single AS (
    SELECT geo_id, name, max(value) AS value FROM stack GROUP BY geo_id, name HAVING count(*) = 1
), wanted AS (
    SELECT geo_id, unnest((SELECT list(DISTINCT name) FROM stack)) AS name FROM (SELECT DISTINCT geo_id FROM stack)
)
SELECT geo_id, name, value FROM wanted LEFT JOIN single USING (geo_id, name)
