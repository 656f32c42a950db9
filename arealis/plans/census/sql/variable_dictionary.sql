-- uses: cleaned_entries
SELECT entry_id, (row_number() OVER (ORDER BY entry_id))::INT AS ordinal, table_code, scot_name, eng_wa_name, name
FROM cleaned_entries
WHERE included
