SELECT view_id, city, age_bracket || '_' || gender AS age_gender, sum(sessions)::BIGINT AS sessions_demog
FROM web_sessions
WHERE session_date BETWEEN DATE '2021-01-01' AND DATE '2022-12-31' AND city IS NOT NULL AND age_gender IS NOT NULL
GROUP BY ALL
