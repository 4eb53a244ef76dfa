-- Only columns that come from the source unchanged can fail; the derived ones hold by construction.
WITH fact AS @fct_encounter,
drugs AS @stg_medications,
gaps (model_name, column_name) AS (
    SELECT 'diabetic_data', 'encounter_id' FROM @diabetic_data WHERE encounter_id IS NULL
    UNION ALL SELECT 'diabetic_data', 'patient_nbr' FROM @diabetic_data WHERE patient_nbr IS NULL
    UNION ALL SELECT 'diabetic_data', 'readmitted' FROM @diabetic_data WHERE readmitted IS NULL
    UNION ALL SELECT unnest(['stg_encounters', 'fct_encounter']), 'patient_id' FROM fact WHERE patient_id IS NULL
    UNION ALL SELECT 'stg_encounters', 'length_of_stay_days' FROM fact WHERE length_of_stay_days IS NULL
    UNION ALL SELECT 'stg_medications', 'encounter_id' FROM drugs WHERE encounter_id IS NULL
    UNION ALL SELECT 'stg_medications', 'dose_status' FROM drugs WHERE dose_status IS NULL
    UNION ALL SELECT 'dim_patient', 'patient_id' FROM @dim_patient WHERE patient_id IS NULL
), strays (model_name, column_name, bad_value) AS (
    SELECT 'diabetic_data', 'readmitted', readmitted FROM @diabetic_data WHERE readmitted NOT IN ('<30', '>30', 'NO')
    UNION ALL SELECT 'stg_encounters', 'gender', gender FROM fact
        WHERE gender NOT IN ('Male', 'Female', 'Unknown/Invalid')
    UNION ALL SELECT 'stg_medications', 'dose_status', dose_status FROM drugs
        WHERE dose_status NOT IN ('No', 'Steady', 'Up', 'Down')
), repeats AS (
    SELECT encounter_id::VARCHAR AS bad_value, count(*) AS copies FROM fact GROUP BY ALL HAVING copies > 1
)
SELECT model_name, column_name, 'not_null' AS check_name, NULL::VARCHAR AS bad_value, count(*) AS occurrences
FROM gaps GROUP BY ALL
UNION ALL
SELECT model_name, column_name, 'accepted_values', bad_value, count(*) FROM strays GROUP BY ALL
UNION ALL
SELECT unnest(['diabetic_data', 'stg_encounters', 'fct_encounter']), 'encounter_id', 'unique', bad_value, copies
FROM repeats
