-- uses: home_sessions
SELECT view_id, x, y, sum(sessions) / nullif(sum(sum(sessions)) OVER (PARTITION BY view_id), 0) AS share
FROM home_sessions JOIN web_views USING (view_id)
WHERE in_period
GROUP BY view_id, city, latitude, longitude, x, y
