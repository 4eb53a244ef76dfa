SELECT * FROM (
    SELECT encounter_id, patient_nbr, readmitted, concat_ws(',',
        if(encounter_id IS NULL, 'missing_encounter_id', NULL),
        if(count(encounter_id) OVER (PARTITION BY encounter_id) > 1, 'repeated_encounter_id', NULL),
        if(patient_nbr IS NULL, 'missing_patient', NULL),
        if(time_in_hospital IS NULL, 'missing_length_of_stay', NULL),
        if(readmitted IN ('<30', '>30', 'NO'), NULL, 'bad_outcome'),
        if(gender NOT IN ('Male', 'Female', 'Unknown/Invalid'), 'bad_gender', NULL),
        if(len([status FOR status IN [
            metformin, repaglinide, nateglinide, chlorpropamide, glimepiride, acetohexamide, glipizide,
            glyburide, tolbutamide, pioglitazone, rosiglitazone, acarbose, miglitol, troglitazone,
            tolazamide, examide, citoglipton, insulin, glyburide_metformin, glipizide_metformin,
            glimepiride_pioglitazone, metformin_rosiglitazone, metformin_pioglitazone
        ] IF status IN ('No', 'Steady', 'Up', 'Down')]) < 23, 'bad_dose_status', NULL)) AS reasons
    FROM @diabetic_data
)
WHERE reasons <> ''
