SELECT encounter_id, patient_nbr AS patient_id, nullif(race, 'None') AS race, gender, age AS age_bracket,
    nullif(weight, 'None') AS weight_bracket, admission_type_id, discharge_disposition_id, admission_source_id,
    time_in_hospital AS length_of_stay_days, nullif(payer_code, 'None') AS payer_code,
    nullif(medical_specialty, 'None') AS medical_specialty, num_lab_procedures, num_procedures, num_medications,
    number_outpatient AS num_outpatient_prior_year, number_emergency AS num_emergency_prior_year,
    number_inpatient AS num_inpatient_prior_year, number_diagnoses AS num_diagnoses,
    diag_1 AS diagnosis_1_icd9, diag_2 AS diagnosis_2_icd9, diag_3 AS diagnosis_3_icd9,
    nullif(max_glu_serum, 'None') AS max_glucose_serum, nullif(a1cresult, 'None') AS a1c_result,
    if(med_change = 'Ch', 1, 0) AS medication_changed_flag,
    if(diabetesmed = 'Yes', 1, 0) AS on_diabetes_medication_flag,
    if(readmitted = '<30', 1, 0) AS readmitted_30d_flag, if(readmitted IN ('<30', '>30'), 1, 0) AS readmitted_any_flag,
    readmitted AS readmitted_raw
FROM @diabetic_data
WHERE encounter_id IS NOT NULL
