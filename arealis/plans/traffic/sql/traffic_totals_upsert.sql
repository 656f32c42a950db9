SELECT view_id, date_trunc('month', session_date)::DATE AS month_start, country, city,
       sum(sessions)::BIGINT AS sessions,
       count(DISTINCT date_trunc('quarter', make_timestamp(epoch_us(exported_at))))::INT AS n_deliveries,
       max(exported_at) AS last_exported_at
FROM web_sessions
GROUP BY ALL
