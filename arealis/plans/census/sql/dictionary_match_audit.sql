-- uses: column_roles, classified_files, variable_dictionary, census_cells
WITH found AS (
    SELECT file_id, clean_label FROM column_roles WHERE wanted AND role = 'measure'
), expected AS (
    SELECT file_id, if(source = 'scotland', scot_name, eng_wa_name) AS clean_label
    FROM classified_files JOIN variable_dictionary USING (table_code)
    WHERE wanted AND clean_label IS NOT NULL
), problems AS (
    SELECT *, 'unclaimed' AS problem FROM (FROM found EXCEPT FROM expected)
    UNION ALL
    SELECT *, 'absent' FROM (FROM expected EXCEPT FROM found)
)
SELECT file_id, clean_label, problem, count(value) AS n_numbers
FROM problems LEFT JOIN (FROM census_cells JOIN census_lines USING (line_id)) USING (file_id, clean_label)
GROUP BY ALL
