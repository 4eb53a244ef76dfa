SELECT column_name, bad_value, count(*) AS occurrences, min(encounter_id) AS first_encounter_id
FROM (
    SELECT 'readmitted', readmitted, encounter_id FROM @diabetic_data WHERE readmitted NOT IN ('<30', '>30', 'NO')
    UNION ALL
    SELECT 'gender', gender, encounter_id FROM @diabetic_data WHERE gender NOT IN ('Male', 'Female', 'Unknown/Invalid')
    UNION ALL
    SELECT drug_column, dose_status, encounter_id
        FROM @drug_statuses WHERE dose_status NOT IN ('No', 'Steady', 'Up', 'Down')
) AS strays (column_name, bad_value, encounter_id)
GROUP BY ALL
