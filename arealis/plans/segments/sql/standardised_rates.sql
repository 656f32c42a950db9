-- uses: census_facts_2011
WITH areas AS (
    SELECT geo_id, max(value) FILTER (name = 'variable_all_usual_residents') AS residents
    FROM census_facts_2011
    GROUP BY geo_id
    HAVING count(value) = count(*) AND residents > 0
), rates AS (
    SELECT geo_id, name, value / residents AS rate
    FROM census_facts_2011 JOIN areas USING (geo_id)
    WHERE name <> 'variable_all_usual_residents'
), scales AS (
    SELECT name, avg(rate) AS mean, stddev_samp(rate) AS deviation, min(rate) = max(rate) AS constant
    FROM rates
    GROUP BY name
)
SELECT geo_id, name, rate, if(constant, 0, (rate - mean) / deviation) AS z FROM rates JOIN scales USING (name)
