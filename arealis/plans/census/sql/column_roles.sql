-- uses: classified_files, census_header_labels
SELECT *, CASE WHEN source = 'scotland' THEN if(position = 1, 'area', 'measure')
               WHEN clean_label = 'geography_code' THEN 'area'
               WHEN clean_label NOT IN ('date', 'geography', 'rural_urban') THEN 'measure' END AS role
FROM classified_files JOIN census_header_labels USING (file_id)
WHERE source IS NOT NULL
