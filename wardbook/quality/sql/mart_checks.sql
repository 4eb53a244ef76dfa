WITH f AS @fct_encounter,
p AS @dim_patient,
c AS @dim_diagnosis_category,
results (model_name, column_name, check_name, failures) AS (
    SELECT 'fct_encounter', 'encounter_id', 'unique', count(*)
        FROM (SELECT encounter_id FROM f GROUP BY ALL HAVING count(encounter_id) > 1)
    UNION ALL SELECT 'fct_encounter', 'encounter_id', 'not_null', count(*) - count(encounter_id) FROM f
    UNION ALL SELECT 'fct_encounter', 'patient_id', 'not_null', count(*) - count(patient_id) FROM f
    UNION ALL SELECT 'fct_encounter', 'primary_diagnosis_category', 'not_null',
        count(*) - count(primary_diagnosis_category) FROM f
    UNION ALL SELECT 'fct_encounter', 'readmitted_30d_flag', 'not_null', count(*) - count(readmitted_30d_flag) FROM f
    UNION ALL SELECT 'fct_encounter', 'primary_diagnosis_category', 'accepted_values',
        count(DISTINCT primary_diagnosis_category) FROM f
        WHERE primary_diagnosis_category NOT IN (SELECT category_name FROM @diagnosis_categories)
    UNION ALL SELECT 'fct_encounter', 'age_group', 'accepted_values', count(DISTINCT age_group) FROM f
        WHERE age_group NOT IN ('Young', 'Middle', 'Senior', 'Elderly', 'Unknown')
    UNION ALL SELECT 'fct_encounter', 'readmitted_30d_flag', 'accepted_values', count(DISTINCT readmitted_30d_flag)
        FROM f
        WHERE readmitted_30d_flag NOT IN (0, 1)
    UNION ALL SELECT 'fct_encounter', 'a1c_tested_flag', 'accepted_values', count(DISTINCT a1c_tested_flag) FROM f
        WHERE a1c_tested_flag NOT IN (0, 1)
    UNION ALL SELECT 'fct_encounter', 'high_utilizer_flag', 'accepted_values', count(DISTINCT high_utilizer_flag) FROM f
        WHERE high_utilizer_flag NOT IN (0, 1)
    UNION ALL SELECT 'fct_encounter', 'long_stay_flag', 'accepted_values', count(DISTINCT long_stay_flag) FROM f
        WHERE long_stay_flag NOT IN (0, 1)
    UNION ALL SELECT 'fct_encounter', 'complex_case_flag', 'accepted_values', count(DISTINCT complex_case_flag) FROM f
        WHERE complex_case_flag NOT IN (0, 1)
    UNION ALL SELECT 'dim_patient', 'patient_id', 'unique', count(*)
        FROM (SELECT patient_id FROM p GROUP BY ALL HAVING count(patient_id) > 1)
    UNION ALL SELECT 'dim_patient', 'patient_id', 'not_null', count(*) - count(patient_id) FROM p
    UNION ALL SELECT 'dim_patient', 'total_encounters', 'not_null', count(*) - count(total_encounters) FROM p
    UNION ALL SELECT 'dim_patient', 'patient_encounter_segment', 'not_null',
        count(*) - count(patient_encounter_segment) FROM p
    UNION ALL SELECT 'dim_patient', 'patient_encounter_segment', 'accepted_values',
        count(DISTINCT patient_encounter_segment) FROM p
        WHERE patient_encounter_segment NOT IN ('Single-encounter', 'Repeat (2-5)', 'Frequent (6-10)',
            'Very Frequent (10+)')
    UNION ALL SELECT 'dim_patient', 'ever_high_utilizer_flag', 'accepted_values',
        count(DISTINCT ever_high_utilizer_flag) FROM p
        WHERE ever_high_utilizer_flag NOT IN (0, 1)
    UNION ALL SELECT 'dim_patient', 'ever_long_stay_flag', 'accepted_values', count(DISTINCT ever_long_stay_flag) FROM p
        WHERE ever_long_stay_flag NOT IN (0, 1)
    UNION ALL SELECT 'dim_patient', 'ever_complex_case_flag', 'accepted_values',
        count(DISTINCT ever_complex_case_flag) FROM p
        WHERE ever_complex_case_flag NOT IN (0, 1)
    UNION ALL SELECT 'dim_diagnosis_category', 'category_name', 'unique', count(*)
        FROM (SELECT category_name FROM c GROUP BY ALL HAVING count(category_name) > 1)
    UNION ALL SELECT 'dim_diagnosis_category', 'display_order', 'unique', count(*)
        FROM (SELECT display_order FROM c GROUP BY ALL HAVING count(display_order) > 1)
    UNION ALL SELECT 'dim_diagnosis_category', 'category_name', 'not_null', count(*) - count(category_name) FROM c
    UNION ALL SELECT 'dim_diagnosis_category', 'display_order', 'not_null', count(*) - count(display_order) FROM c
    UNION ALL SELECT 'dim_diagnosis_category', 'total_encounters', 'not_null', count(*) - count(total_encounters) FROM c
    UNION ALL SELECT 'dim_diagnosis_category', 'category_name', 'accepted_values', count(DISTINCT category_name) FROM c
        WHERE category_name NOT IN (SELECT category_name FROM @diagnosis_categories)
)
SELECT *, failures = 0 AS passed FROM results
