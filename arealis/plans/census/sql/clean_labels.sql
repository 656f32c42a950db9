-- Every label of a header or of the dictionary, with its snake-case form.
-- uses: header_fields
WITH labels AS (
    SELECT label FROM header_fields
    UNION SELECT unnest([scot_name, eng_wa_name, common_name]) FROM variable_names
), spelled AS (
    SELECT label,
           replace(replace(translate(strip_accents(label), '''"', ''), '%', '_percent_'), '#', '_number_') AS text
    FROM labels
), joined AS (
    SELECT label,
           trim(regexp_replace(lower(regexp_replace(text, '([a-z])([A-Z])', '\1_\2', 'g')),
                               '[^a-z0-9]+', '_', 'g'), '_') AS text
    FROM spelled
)
SELECT label, if(regexp_matches(text, '^[a-z]'), text, 'x' || text) AS cleaned FROM joined
