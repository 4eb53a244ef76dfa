WITH raw AS (SELECT * FROM @diabetic_data),
results (model_name, column_name, check_name, failures) AS (
    SELECT 'diabetic_data', 'encounter_id', 'unique', count(*)
        FROM (SELECT encounter_id FROM raw GROUP BY ALL HAVING count(encounter_id) > 1)
    UNION ALL SELECT 'diabetic_data', 'encounter_id', 'not_null', count(*) - count(encounter_id) FROM raw
    UNION ALL SELECT 'diabetic_data', 'patient_nbr', 'not_null', count(*) - count(patient_nbr) FROM raw
    UNION ALL SELECT 'diabetic_data', 'readmitted', 'not_null', count(*) - count(readmitted) FROM raw
    UNION ALL SELECT 'diabetic_data', 'readmitted', 'accepted_values', count(DISTINCT readmitted) FROM raw
        WHERE readmitted NOT IN ('<30', '>30', 'NO')
)
SELECT *, failures = 0 AS passed FROM results
