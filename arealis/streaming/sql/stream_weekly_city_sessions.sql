-- uses: home_sessions
SELECT date_trunc('week', session_date)::DATE AS week_start, city, sum(sessions)::BIGINT AS sessions,
       sum(if(export_date > session_date + 1, sessions, 0))::BIGINT AS late_sessions
FROM home_sessions
GROUP BY ALL
