-- uses: census_facts_2011, area_neighbours
WITH RECURSIVE counts AS (
    SELECT geo_id, max(value) FILTER (name = 'variable_all_usual_residents') AS residents,
           max(value) FILTER (name = 'age_65_plus') AS n_older
    FROM census_facts_2011
    GROUP BY geo_id
    HAVING residents > 0 AND n_older IS NOT NULL
), areas AS (
    SELECT *, n_older / residents >= sum(n_older) OVER () / sum(residents) OVER () AS older FROM counts
), links AS MATERIALIZED (
    SELECT unnest([a.geo_id, b.geo_id]) AS geo_id, unnest([b.geo_id, a.geo_id]) AS next_id
    FROM area_neighbours n JOIN areas a ON a.geo_id = n.geo_id JOIN areas b ON b.geo_id = n.neighbour_id
    WHERE a.older = b.older
), reached AS (
    SELECT geo_id, geo_id AS start_id FROM areas
    UNION SELECT next_id, start_id FROM reached JOIN links USING (geo_id) WHERE start_id < next_id
)
SELECT geo_id, older, zone_id, count(*) OVER (PARTITION BY zone_id) AS n_areas,
       sum(residents) OVER (PARTITION BY zone_id) AS zone_residents
FROM areas JOIN (SELECT geo_id, min(start_id) AS zone_id FROM reached GROUP BY geo_id) USING (geo_id)
