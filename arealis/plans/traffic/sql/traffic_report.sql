-- uses: home_sessions
SELECT view_id, city, latitude, longitude, sum(sessions)::BIGINT AS sessions
FROM home_sessions JOIN web_views USING (view_id)
WHERE in_period
GROUP BY ALL
