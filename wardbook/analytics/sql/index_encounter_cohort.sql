SELECT patient_id, encounter_id, age_group, primary_diagnosis_category, a1c_tested_flag, medication_changed_flag,
    readmitted_30d_flag, row_number() OVER (PARTITION BY patient_id ORDER BY encounter_id DESC) - 1 AS later_stays
FROM @fct_encounter(settled_rows)
QUALIFY encounter_id
    = min(if(discharge_disposition_id IN (11, 13, 14, 19, 20, 21), NULL, encounter_id)) OVER (PARTITION BY patient_id)
