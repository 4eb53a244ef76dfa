SELECT patient_id, total_encounters, total_readmissions_30d, readmission_rate_30d_pct, ever_high_utilizer_flag,
    patient_encounter_segment, last_encounter_id
FROM @dim_patient(current_stays)
JOIN (SELECT patient_nbr, max(encounter_id) AS last_encounter_id
    FROM @current_stays GROUP BY ALL) ON patient_nbr = patient_id
