-- uses: place_shares, benchmark_views
SELECT y AS latitude, x AS longitude, avg(share) AS sessions_pct
FROM place_shares JOIN benchmark_views USING (view_id)
WHERE x <> 0 OR y <> 0
GROUP BY ALL
