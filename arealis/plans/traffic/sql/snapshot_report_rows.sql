-- uses: traffic_report
SELECT account_id, account_name, website_url, view_id, city, latitude, longitude, sessions
FROM web_views LEFT JOIN traffic_report USING (view_id)
