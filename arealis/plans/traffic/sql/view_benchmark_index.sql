-- uses: place_shares, traffic_benchmark
SELECT view_id, latitude, longitude, sum(share) AS share, sessions_pct,
       100 * sum(share) / nullif(sessions_pct, 0) AS benchmark_index
FROM place_shares JOIN traffic_benchmark ON latitude = y AND longitude = x
GROUP BY view_id, latitude, longitude, sessions_pct
