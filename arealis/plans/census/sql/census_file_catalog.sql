-- uses: classified_files
SELECT file_path, source, table_code, wanted,
       (SELECT count(*) FROM census_lines l WHERE l.file_id = f.file_id AND csv_line <> '') AS n_lines
FROM classified_files f
