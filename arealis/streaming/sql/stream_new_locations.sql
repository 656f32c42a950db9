-- uses: home_sessions
SELECT city, latitude, longitude, exported_at AS first_exported_at, view_id AS first_view_id
FROM home_sessions
WHERE x <> 0 OR y <> 0
QUALIFY row_number() OVER (PARTITION BY city, latitude, longitude ORDER BY exported_at, view_id) = 1
