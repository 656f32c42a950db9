-- uses: census_facts_2011, census_facts_2021
SELECT geo_id, name, a.value AS value_2011, b.value AS value_2021, b.value / nullif(a.value, 0) AS growth
FROM census_facts_2011 a FULL JOIN census_facts_2021 b USING (geo_id, name)
WHERE geo_id[1] IN ('E', 'W')
