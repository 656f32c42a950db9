-- uses: home_sessions, benchmark_views
WITH shares AS (
    SELECT view_id, city, age_bracket || '_' || gender AS age_gender, sum(sessions)::BIGINT AS sessions_demog,
           sum(sum(sessions)) OVER (PARTITION BY view_id, city) AS total
    FROM home_sessions JOIN web_views USING (view_id)
    WHERE in_period AND city <> '(not set)'
    GROUP BY view_id, city, age_gender
), panel AS (
    SELECT g.city, g.age_gender, avg(coalesce(s.sessions_demog / s.total, 0)) AS panel_pct
    FROM (SELECT DISTINCT city, age_gender FROM shares) g
    JOIN (SELECT DISTINCT view_id, city FROM shares JOIN benchmark_views USING (view_id) WHERE total > 0) p USING (city)
    LEFT JOIN shares s ON s.view_id = p.view_id AND s.city = g.city AND s.age_gender IS NOT DISTINCT FROM g.age_gender
    GROUP BY ALL
)
SELECT view_id, s.city, s.age_gender, dense_rank() OVER (PARTITION BY view_id ORDER BY total DESC, s.city) AS city_rank,
       sessions_demog, sessions_demog / nullif(total, 0) AS demog_pct, panel_pct,
       100 * demog_pct / nullif(panel_pct, 0) AS audience_index
FROM shares s LEFT JOIN panel p ON p.city = s.city AND p.age_gender IS NOT DISTINCT FROM s.age_gender
