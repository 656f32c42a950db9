-- uses: traffic_report
WITH reports AS (
    SELECT view_id, count(*) AS n_rows, sum(sessions)::BIGINT AS total,
           list(struct_pack(city, latitude, longitude, sessions)
                ORDER BY city NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS report
    FROM traffic_report
    GROUP BY view_id
)
SELECT view_id, account_id, account_name, website_url, coalesce(report, []) AS report,
       coalesce(n_rows, 0) AS n_rows, coalesce(total, 0) AS sessions
FROM web_views LEFT JOIN reports USING (view_id)
