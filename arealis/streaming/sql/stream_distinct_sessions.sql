SELECT view_id, date_trunc('month', session_date)::DATE AS month_start, count(*) AS n_rows,
       sum(sessions)::BIGINT AS sessions
FROM (SELECT DISTINCT * FROM web_sessions)
GROUP BY ALL
