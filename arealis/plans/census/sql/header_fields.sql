WITH split AS (
    SELECT file_id, regexp_extract_all(csv_header || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields FROM census_files
), fields AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS field FROM split
)
SELECT file_id, position, trim(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ' ') AS label FROM fields
