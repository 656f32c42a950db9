-- uses: column_roles, line_texts
WITH cells AS (
    SELECT line_id, m.clean_label, m.source, m.table_code, texts[a.position] AS geo_id, texts[m.position] AS raw_text,
           if(raw_text = '-', '0', replace(raw_text, ',', '')) AS digits
    FROM line_texts l
    JOIN column_roles m ON m.file_id = l.file_id AND m.role = 'measure'
    LEFT JOIN column_roles a ON a.file_id = l.file_id AND a.role = 'area'
)
SELECT * EXCLUDE (digits),
       CASE WHEN regexp_full_match(digits, '[0-9eE.+-]+') AND isfinite(try_cast(digits AS DOUBLE))
            THEN digits::DOUBLE END AS value
FROM cells
