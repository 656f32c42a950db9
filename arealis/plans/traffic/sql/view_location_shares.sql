-- uses: traffic_report
SELECT view_id, row_number() OVER (PARTITION BY view_id ORDER BY sessions DESC, city, latitude, longitude) AS position,
       city, latitude, longitude, sessions, sessions / nullif(sum(sessions) OVER (PARTITION BY view_id), 0) AS share
FROM traffic_report
