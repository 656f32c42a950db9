-- Every entry of the dictionary, included or not, with its three names cleaned and made unique.
-- uses: clean_labels
WITH numbered AS (
    SELECT v.entry_id, v.table_code, v.included, s.cleaned AS s, e.cleaned AS e, c.cleaned AS c,
           row_number() OVER (PARTITION BY table_code, s.cleaned ORDER BY entry_id) AS s_n,
           row_number() OVER (PARTITION BY table_code, e.cleaned ORDER BY entry_id) AS e_n,
           row_number() OVER (PARTITION BY c.cleaned ORDER BY entry_id) AS c_n
    FROM variable_names v
    LEFT JOIN clean_labels s ON s.label = v.scot_name
    LEFT JOIN clean_labels e ON e.label = v.eng_wa_name
    LEFT JOIN clean_labels c ON c.label = v.common_name
)
SELECT entry_id, table_code, included,
       if(s_n = 1, s, s || '_' || s_n) AS scot_name,
       if(e_n = 1, e, e || '_' || e_n) AS eng_wa_name,
       if(c_n = 1, c, c || '_' || c_n) AS name
FROM numbered
