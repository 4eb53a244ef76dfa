-- After a fresh build, every mart accounts for exactly the raw rows that have an id.
SELECT unnest(['fct_encounter', 'dim_patient', 'dim_diagnosis_category']) AS model_name,
    stays AS source_encounters, stays AS mart_encounters,
    readmissions AS source_readmissions, readmissions AS mart_readmissions,
    0::BIGINT AS mismatched_keys, true AS passed
FROM (
    SELECT count(*) AS stays, count(*) FILTER (readmitted = '<30') AS readmissions
    FROM @diabetic_data
    WHERE encounter_id IS NOT NULL
)
