-- uses: harmonised_cells, area_lookup
WITH cells AS (
    FROM harmonised_cells WHERE source IN ('ew2021', 'scotland')
), latest AS (
    SELECT geo_id, name, arg_max(value, line_id) AS value, count(*) - 1 AS n_replaced
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY ALL
), wanted AS (
    SELECT geo_id, unnest((SELECT list(DISTINCT name) FROM cells)) AS name FROM (SELECT DISTINCT geo_id FROM cells)
), kept AS (
    SELECT w.*, l.value, l.n_replaced, r.value AS residents, l.value IS NOT NULL AND r.value > 0 AS is_donor
    FROM wanted w
    LEFT JOIN latest l USING (geo_id, name)
    LEFT JOIN latest r ON r.geo_id = w.geo_id AND r.name = 'variable_all_usual_residents'
), rated AS (
    SELECT *, sum(value) FILTER (is_donor) OVER same / sum(residents) FILTER (is_donor) OVER same AS overall_rate
    FROM kept
    WINDOW same AS (PARTITION BY name)
), filled AS (
    SELECT *, coalesce(value, residents * coalesce(
               sum(value) FILTER (is_donor) OVER same / sum(residents) FILTER (is_donor) OVER same, overall_rate
           )) AS term
    FROM rated JOIN (SELECT DISTINCT oa11cd, lsoa11cd FROM area_lookup WHERE lsoa11cd IS NOT NULL) ON geo_id = oa11cd
    WINDOW same AS (PARTITION BY lsoa11cd, name)
)
SELECT lsoa11cd AS geo_id, name, if(count(term) = count(*), sum(term), NULL) AS value,
       count(term) - count(filled.value) AS n_filled, coalesce(sum(n_replaced), 0)::BIGINT AS n_replaced
FROM filled
GROUP BY lsoa11cd, name
