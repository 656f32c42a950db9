-- uses: home_sessions, coordinates_in_shapes
WITH placed AS (
    SELECT x, y, min(shape_id)::BIGINT AS region_id
    FROM coordinates_in_shapes
    WHERE layer = 'region'
    GROUP BY ALL HAVING count(*) = 1
), weekly AS (
    SELECT view_id, region_id, (session_date - DATE '2021-10-04') // 7 AS week, sum(sessions) AS sessions
    FROM home_sessions JOIN placed USING (x, y)
    WHERE session_date - DATE '2021-10-04' BETWEEN 0 AND 56 * 7 - 1
    GROUP BY ALL
), dense AS (
    SELECT view_id, region_id, week < 52 AS in_base, coalesce(sessions, 0) AS y,
           sum(coalesce(sessions, 0)) OVER (PARTITION BY view_id, week) - y AS x
    FROM (SELECT view_id, region_id, unnest(range(56)) AS week FROM (SELECT DISTINCT view_id, region_id FROM weekly))
    LEFT JOIN weekly USING (view_id, region_id, week)
), fits AS (
    SELECT view_id, region_id, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, avg(x) AS m, regr_sxx(y, x) AS s
    FROM dense
    WHERE in_base
    GROUP BY ALL HAVING min(x) < max(x)
)
SELECT view_id, region_id, (sum(y) FILTER (NOT in_base))::BIGINT AS actual,
       sum(a + b * x) FILTER (NOT in_base) AS expected, actual - expected AS lift,
       sqrt(sum((y - a - b * x) ^ 2) FILTER (in_base) / 50
            * (4 + 16 / 52 + sum(x - m) FILTER (NOT in_base) ^ 2 / min(s))) AS std_error
FROM dense LEFT JOIN fits USING (view_id, region_id)
GROUP BY view_id, region_id
