-- uses: home_sessions, coordinates_in_shapes
SELECT shape_id AS ladcd, month_start, sum(sessions)::BIGINT AS sessions
FROM home_sessions LEFT JOIN (FROM coordinates_in_shapes WHERE layer = 'lad') USING (x, y)
GROUP BY ALL
