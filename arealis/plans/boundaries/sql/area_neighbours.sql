-- uses: ring_edges
WITH segments AS (
    SELECT DISTINCT shape_id, least([x0, y0], [x1, y1]) AS one_end, greatest([x0, y0], [x1, y1]) AS other_end
    FROM ring_edges
    WHERE layer = 'lsoa' AND [x0, y0] <> [x1, y1]
)
SELECT a.shape_id AS geo_id, b.shape_id AS neighbour_id, sum(list_distance(one_end, other_end)) AS border_m
FROM segments a JOIN segments b USING (one_end, other_end)
WHERE a.shape_id < b.shape_id
GROUP BY ALL
