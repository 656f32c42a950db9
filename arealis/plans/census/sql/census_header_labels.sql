-- uses: header_fields, clean_labels
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_id, cleaned ORDER BY position) AS n
    FROM header_fields JOIN clean_labels USING (label)
)
SELECT file_id, position, label, if(n = 1, cleaned, cleaned || '_' || n) AS clean_label FROM numbered
