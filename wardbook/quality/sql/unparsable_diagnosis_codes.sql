SELECT icd9_code, count(*) AS occurrences, count(*) FILTER (diagnosis_position = 1) AS primary_occurrences,
    min(encounter_id) AS first_encounter_id
FROM @int_icd9_grouped
WHERE code_type = 'N' AND icd9_integer IS NULL
GROUP BY icd9_code
