-- uses: home_sessions
SELECT month_start, city, sum(sessions)::BIGINT AS approx_sessions,
       (sum(sum(sessions)) OVER (PARTITION BY month_start))::BIGINT AS month_sessions
FROM home_sessions
WHERE city <> '(not set)'
GROUP BY month_start, city
QUALIFY month_sessions > 0 AND 100 * approx_sessions >= month_sessions
