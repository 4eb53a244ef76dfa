-- The distinct codes of each encounter id, and whether any row of the id was readmitted.
SELECT encounter_id, icd9_code, diagnosis_category, readmitted, max(is_primary_diagnosis_flag) AS is_primary
FROM @int_icd9_grouped
JOIN (SELECT encounter_id, max(readmitted_30d_flag) AS readmitted FROM @stg_encounters GROUP BY ALL)
    USING (encounter_id)
GROUP BY ALL
