-- uses: home_sessions
WITH cities AS (
    SELECT view_id, city, sum(sessions)::BIGINT AS sessions
    FROM home_sessions
    WHERE in_period
    GROUP BY view_id, city
    QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY city) <= 10
), known AS (
    SELECT view_id, city, age_bracket || '_' || gender AS age_gender, sum(sessions)::BIGINT AS sessions_demog
    FROM home_sessions
    WHERE in_period AND age_gender IS NOT NULL
    GROUP BY ALL
)
SELECT view_id, city, age_gender, sessions, sessions_demog, sessions_demog / nullif(sessions, 0) AS demog_pct
FROM cities LEFT JOIN known USING (view_id, city)
WHERE city <> '(not set)'
