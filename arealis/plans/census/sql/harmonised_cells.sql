-- uses: census_cells, variable_dictionary
SELECT line_id, name, source, geo_id, value
FROM census_cells JOIN variable_dictionary USING (table_code)
WHERE clean_label = if(source = 'scotland', scot_name, eng_wa_name) AND name IS NOT NULL AND geo_id IS NOT NULL
