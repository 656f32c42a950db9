-- uses: home_sessions, coordinates_in_shapes
SELECT view_id, month_start, shape_id::BIGINT AS region_id, sum(sessions)::BIGINT AS sessions
FROM home_sessions LEFT JOIN (FROM coordinates_in_shapes WHERE layer = 'region') USING (x, y)
GROUP BY ALL
