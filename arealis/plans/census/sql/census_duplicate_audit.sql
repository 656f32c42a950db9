-- uses: harmonised_cells
SELECT source, geo_id, name, count(*) AS n, count(DISTINCT value) AS n_values
FROM harmonised_cells
GROUP BY source, geo_id, name
HAVING n > 1
