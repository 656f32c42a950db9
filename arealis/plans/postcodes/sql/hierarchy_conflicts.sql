-- uses: clean_directory
WITH links AS (
    SELECT 'oa' AS level, oa11cd AS child_id, lsoa11cd AS parent_id, pcd7 FROM clean_directory
    UNION SELECT 'lsoa', lsoa11cd, msoa11cd, pcd7 FROM clean_directory
    UNION SELECT 'msoa', msoa11cd, ladcd, pcd7 FROM clean_directory
), parents AS (
    SELECT level, child_id, parent_id, count(*) AS n,
           row_number() OVER (PARTITION BY level, child_id ORDER BY count(*) DESC, parent_id) AS place
    FROM links
    WHERE child_id IS NOT NULL AND parent_id IS NOT NULL
    GROUP BY level, child_id, parent_id
)
SELECT level, child_id, count(*) AS n_parents, max(parent_id) FILTER (place = 1) AS main_parent,
       (sum(n) FILTER (place > 1))::BIGINT AS n_elsewhere
FROM parents
GROUP BY level, child_id
HAVING n_parents > 1
