-- uses: home_sessions
SELECT city, latitude, longitude, x, y, date_trunc('quarter', min(export_date))::DATE AS added_in
FROM home_sessions JOIN web_views USING (view_id)
WHERE in_period AND view_name = 'All Web Site Data' AND (x <> 0 OR y <> 0)
GROUP BY ALL
