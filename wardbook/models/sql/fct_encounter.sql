SELECT encounter_id, patient_id, race, gender, age_bracket, age_midpoint, coalesce(age_group, 'Unknown') AS age_group,
    weight_bracket, admission_type_id, discharge_disposition_id, admission_source_id, length_of_stay_days, payer_code,
    medical_specialty, num_lab_procedures, num_procedures, num_medications, num_outpatient_prior_year,
    num_emergency_prior_year, num_inpatient_prior_year, num_diagnoses,
    num_outpatient_prior_year::BIGINT + num_emergency_prior_year + num_inpatient_prior_year
        AS total_prior_year_encounters,
    diagnosis_1_icd9 AS primary_diagnosis_icd9, coalesce(diagnosis_category, 'Other') AS primary_diagnosis_category,
    max_glucose_serum, a1c_result, (a1c_result IS NOT NULL)::INT AS a1c_tested_flag, medication_changed_flag,
    on_diabetes_medication_flag, if(total_prior_year_encounters >= 3, 1, 0) AS high_utilizer_flag,
    if(length_of_stay_days >= 8, 1, 0) AS long_stay_flag, if(num_diagnoses >= 8, 1, 0) AS complex_case_flag,
    readmitted_30d_flag, readmitted_any_flag, readmitted_raw
FROM @stg_encounters
LEFT JOIN @age_brackets USING (age_bracket)
LEFT JOIN @diagnosis_codes ON icd9_code = diagnosis_1_icd9
