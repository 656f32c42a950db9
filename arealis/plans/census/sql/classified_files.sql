WITH classified AS (
    SELECT file_id, file_path,
           CASE WHEN regexp_full_match(file_path, '2011/england_wales/[^/]*\.csv') THEN 'ew2011'
                WHEN regexp_full_match(file_path, '2011/scotland/KS/[^/]*\.csv') THEN 'scotland'
                WHEN regexp_full_match(file_path, '2021/england_wales/.*-oa\.csv') THEN 'ew2021' END AS source,
           nullif(regexp_extract(string_split(file_path, '/')[-1], '^[A-Z]{2}[0-9]{3}'), '') AS table_code
    FROM census_files
)
SELECT *, source IS NOT NULL AND EXISTS (FROM variable_names v WHERE included AND v.table_code = c.table_code) AS wanted
FROM classified c
