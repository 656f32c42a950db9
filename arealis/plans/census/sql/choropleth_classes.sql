-- uses: census_facts_2011, area_lookup
WITH rates AS (
    SELECT geo_id,
           max(value) FILTER (name = 'age_18_to_19')
               / nullif(max(value) FILTER (name = 'variable_all_usual_residents'), 0) AS rate
    FROM census_facts_2011
    GROUP BY geo_id
), members AS (
    SELECT ladcd, geo_id, geo_label AS geo_name, rate,
           quantile_cont(rate, [0.25, 0.5, 0.75]) OVER (PARTITION BY ladcd) AS breaks
    FROM (SELECT DISTINCT ladcd, lsoa11cd AS geo_id FROM area_lookup WHERE ladcd IS NOT NULL)
    JOIN area_boundaries ON geo_code = geo_id AND layer = 'lsoa'
    LEFT JOIN rates USING (geo_id)
)
-- The margin absorbs the rounding of a break that is interpolated between two equal rates.
SELECT * EXCLUDE (breaks), if(rate IS NULL, NULL, 1 + len([b FOR b IN breaks IF b <= rate + 1e-15]))::INT AS quartile
FROM members
