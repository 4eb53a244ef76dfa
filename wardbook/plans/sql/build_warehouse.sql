SELECT * FROM (
    SELECT 'stg_encounters', 'staging', 'view', count(*), 29 FROM @stg_encounters
    UNION ALL SELECT 'stg_diagnoses', 'staging', 'view', count(*), 4 FROM @stg_diagnoses
    UNION ALL SELECT 'stg_medications', 'staging', 'view', count(*), 6 FROM @stg_medications
    UNION ALL SELECT 'int_age_numeric', 'staging', 'view', count(*), 4 FROM @int_age_numeric
    UNION ALL SELECT 'int_icd9_grouped', 'staging', 'view', count(*), 7 FROM @int_icd9_grouped
    UNION ALL SELECT 'fct_encounter', 'analytics', 'table', count(*), 35 FROM @fct_encounter
    UNION ALL SELECT 'dim_patient', 'analytics', 'table', count(*), 22 FROM @dim_patient
    UNION ALL SELECT 'dim_diagnosis_category', 'analytics', 'table', count(*), 8 FROM @dim_diagnosis_category
) AS models (model_name, schema_name, materialization, row_count, column_count)
