-- uses: traffic_report
WITH views AS (
    SELECT view_id, website_url, coalesce(sum(sessions), 0)::BIGINT AS sessions, count(sessions) AS n_rows
    FROM web_views LEFT JOIN traffic_report USING (view_id)
    GROUP BY view_id, website_url
)
SELECT * FROM views
QUALIFY row_number() OVER (PARTITION BY website_url ORDER BY sessions DESC, view_id) = 1 AND n_rows >= 800
