-- uses: traffic_report
WITH reached AS (
    SELECT *, count(*) OVER (PARTITION BY view_id) AS n
    FROM (SELECT DISTINCT view_id, city FROM traffic_report WHERE city <> '(not set)')
)
SELECT a.view_id, b.view_id AS other_view_id, count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM reached a JOIN reached b ON a.city = b.city AND a.view_id < b.view_id
GROUP BY a.view_id, b.view_id, a.n, b.n
HAVING jaccard >= 0.5
