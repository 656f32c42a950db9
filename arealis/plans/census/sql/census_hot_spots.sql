-- uses: census_facts_2011, area_neighbours
WITH rates AS (
    SELECT geo_id, f.name, f.value / r.value AS rate
    FROM census_facts_2011 f JOIN census_facts_2011 r USING (geo_id)
    WHERE r.name = 'variable_all_usual_residents' AND f.name <> r.name AND f.value IS NOT NULL AND r.value > 0
), standard AS (
    SELECT geo_id, name, (rate - avg(rate) OVER same) / stddev_samp(rate) OVER same AS z, count(*) OVER same AS n
    FROM rates
    WINDOW same AS (PARTITION BY name)
    QUALIFY min(rate) OVER same < max(rate) OVER same
), near AS (
    SELECT geo_id, neighbour_id FROM area_neighbours
    UNION SELECT neighbour_id, geo_id FROM area_neighbours
    UNION SELECT geo_id, geo_id FROM rates
), sums AS (
    SELECT near.geo_id, name, count(*) AS n_near, sum(z) AS total
    FROM near JOIN standard ON standard.geo_id = neighbour_id
    GROUP BY ALL
)
SELECT geo_id, name, n_near, total / nullif(sqrt(n_near * (n - n_near) / n), 0) AS score,
       CASE WHEN score >= 1.96 THEN 'hot' WHEN score <= -1.96 THEN 'cold' END AS spot
FROM sums JOIN standard USING (geo_id, name)
