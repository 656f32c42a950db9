-- The cleaned fields of every line that is not empty.
WITH split AS (
    SELECT line_id, file_id, regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM census_lines
    WHERE csv_line <> ''
)
SELECT line_id, file_id,
       [nullif(nullif(trim(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ' '), ''), 'NA') FOR f IN fields] AS texts
FROM split
