-- uses: census_facts_2011, census_facts_2021
SELECT edition, name, count(*) - count(value) AS n_null, count(*) AS n_areas,
       min(geo_id) FILTER (value IS NULL) AS first_geo_id
FROM (SELECT 2011 AS edition, * FROM census_facts_2011 UNION ALL SELECT 2021, * FROM census_facts_2021)
GROUP BY edition, name
HAVING n_null > 0
