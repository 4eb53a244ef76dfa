WITH e AS @stg_encounters,
d AS @stg_diagnoses,
m AS @stg_medications,
g AS @int_icd9_grouped,
results (model_name, column_name, check_name, failures) AS (
    SELECT 'stg_encounters', 'encounter_id', 'unique', count(*)
        FROM (SELECT encounter_id FROM e GROUP BY ALL HAVING count(encounter_id) > 1)
    UNION ALL SELECT 'stg_encounters', 'encounter_id', 'not_null', count(*) - count(encounter_id) FROM e
    UNION ALL SELECT 'stg_encounters', 'patient_id', 'not_null', count(*) - count(patient_id) FROM e
    UNION ALL SELECT 'stg_encounters', 'length_of_stay_days', 'not_null', count(*) - count(length_of_stay_days) FROM e
    UNION ALL SELECT 'stg_encounters', 'readmitted_30d_flag', 'not_null', count(*) - count(readmitted_30d_flag) FROM e
    UNION ALL SELECT 'stg_encounters', 'readmitted_any_flag', 'not_null', count(*) - count(readmitted_any_flag) FROM e
    UNION ALL SELECT 'stg_encounters', 'gender', 'accepted_values', count(DISTINCT gender) FROM e
        WHERE gender NOT IN ('Male', 'Female', 'Unknown/Invalid')
    UNION ALL SELECT 'stg_encounters', 'medication_changed_flag', 'accepted_values',
        count(DISTINCT medication_changed_flag) FROM e
        WHERE medication_changed_flag NOT IN (0, 1)
    UNION ALL SELECT 'stg_encounters', 'on_diabetes_medication_flag', 'accepted_values',
        count(DISTINCT on_diabetes_medication_flag) FROM e
        WHERE on_diabetes_medication_flag NOT IN (0, 1)
    UNION ALL SELECT 'stg_encounters', 'readmitted_30d_flag', 'accepted_values', count(DISTINCT readmitted_30d_flag)
        FROM e
        WHERE readmitted_30d_flag NOT IN (0, 1)
    UNION ALL SELECT 'stg_encounters', 'readmitted_any_flag', 'accepted_values', count(DISTINCT readmitted_any_flag)
        FROM e
        WHERE readmitted_any_flag NOT IN (0, 1)
    UNION ALL SELECT 'stg_diagnoses', 'encounter_id', 'not_null', count(*) - count(encounter_id) FROM d
    UNION ALL SELECT 'stg_diagnoses', 'diagnosis_position', 'not_null', count(*) - count(diagnosis_position) FROM d
    UNION ALL SELECT 'stg_diagnoses', 'icd9_code', 'not_null', count(*) - count(icd9_code) FROM d
    UNION ALL SELECT 'stg_diagnoses', 'diagnosis_position', 'accepted_values', count(DISTINCT diagnosis_position) FROM d
        WHERE diagnosis_position NOT IN (1, 2, 3)
    UNION ALL SELECT 'stg_diagnoses', 'is_primary_diagnosis_flag', 'accepted_values',
        count(DISTINCT is_primary_diagnosis_flag) FROM d
        WHERE is_primary_diagnosis_flag NOT IN (0, 1)
    UNION ALL SELECT 'stg_medications', 'encounter_id', 'not_null', count(*) - count(encounter_id) FROM m
    UNION ALL SELECT 'stg_medications', 'medication_name', 'not_null', count(*) - count(medication_name) FROM m
    UNION ALL SELECT 'stg_medications', 'dose_status', 'not_null', count(*) - count(dose_status) FROM m
    UNION ALL SELECT 'stg_medications', 'dose_status', 'accepted_values', count(DISTINCT dose_status) FROM m
        WHERE dose_status NOT IN ('No', 'Steady', 'Up', 'Down')
    UNION ALL SELECT 'stg_medications', 'on_medication_flag', 'accepted_values', count(DISTINCT on_medication_flag)
        FROM m
        WHERE on_medication_flag NOT IN (0, 1)
    UNION ALL SELECT 'stg_medications', 'dose_changed_flag', 'accepted_values', count(DISTINCT dose_changed_flag) FROM m
        WHERE dose_changed_flag NOT IN (0, 1)
    UNION ALL SELECT 'stg_medications', 'dose_direction', 'accepted_values', count(DISTINCT dose_direction) FROM m
        WHERE dose_direction NOT IN (-1, 0, 1)
    UNION ALL SELECT 'int_icd9_grouped', 'encounter_id', 'not_null', count(*) - count(encounter_id) FROM g
    UNION ALL SELECT 'int_icd9_grouped', 'diagnosis_position', 'not_null', count(*) - count(diagnosis_position) FROM g
    UNION ALL SELECT 'int_icd9_grouped', 'icd9_code', 'not_null', count(*) - count(icd9_code) FROM g
    UNION ALL SELECT 'int_icd9_grouped', 'diagnosis_category', 'not_null', count(*) - count(diagnosis_category) FROM g
    UNION ALL SELECT 'int_icd9_grouped', 'diagnosis_position', 'accepted_values', count(DISTINCT diagnosis_position)
        FROM g
        WHERE diagnosis_position NOT IN (1, 2, 3)
    UNION ALL SELECT 'int_icd9_grouped', 'diagnosis_category', 'accepted_values', count(DISTINCT diagnosis_category)
        FROM g
        WHERE diagnosis_category NOT IN (SELECT category_name FROM @diagnosis_categories)
    UNION ALL SELECT 'int_icd9_grouped', 'code_type', 'accepted_values', count(DISTINCT code_type) FROM g
        WHERE code_type NOT IN ('N', 'V', 'E')
)
SELECT *, failures = 0 AS passed FROM results
