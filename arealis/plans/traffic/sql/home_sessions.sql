-- The United Kingdom's rows of all dates, with their coordinates also as numbers.
WITH parsed AS (
    SELECT *, if(regexp_full_match(longitude, ' *[0-9eE.+-]+ *'), try_cast(longitude AS DOUBLE), NULL) AS x,
              if(regexp_full_match(latitude, ' *[0-9eE.+-]+ *'), try_cast(latitude AS DOUBLE), NULL) AS y
    FROM web_sessions
    WHERE country = 'United Kingdom'
)
SELECT * REPLACE (if(isfinite(x), x + 0, NULL) AS x, if(isfinite(y), y + 0, NULL) AS y),
       session_date BETWEEN DATE '2021-01-01' AND DATE '2022-12-31' AS in_period,
       date_trunc('month', session_date)::DATE AS month_start,
       make_timestamp(epoch_us(exported_at))::DATE AS export_date
FROM parsed
