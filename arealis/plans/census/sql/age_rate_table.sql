-- uses: census_facts_2021
WITH wide AS (
    PIVOT census_facts_2021
    ON name IN ('variable_all_usual_residents' AS residents, 'age_0_to_17', 'age_18_to_24', 'age_25_to_34',
                'age_35_to_44', 'age_45_to_54', 'age_55_to_64', 'age_65_plus')
    USING max(value)
)
SELECT geo_id, residents, COLUMNS('^age_') / nullif(residents, 0) FROM wide
