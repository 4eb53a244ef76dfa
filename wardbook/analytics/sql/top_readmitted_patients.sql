SELECT age_group,
    (row_number() OVER (PARTITION BY age_group ORDER BY total_readmissions_30d DESC, total_encounters DESC,
        patient_id))::INT
        AS patient_rank,
    patient_id, total_readmissions_30d, total_encounters, readmission_rate_30d_pct, patient_encounter_segment
FROM @dim_patient
WHERE patient_id IS NOT NULL AND total_readmissions_30d >= 1
QUALIFY patient_rank <= 100
