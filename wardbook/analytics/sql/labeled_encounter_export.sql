WITH labels AS @code_labels
SELECT f.*, t.description AS admission_type, d.description AS discharge_disposition, s.description AS admission_source,
    patient_encounter_segment, display_order
FROM @fct_encounter f
LEFT JOIN labels t ON t.section = 'admission_type' AND t.code = admission_type_id
LEFT JOIN labels d ON d.section = 'discharge_disposition' AND d.code = discharge_disposition_id
LEFT JOIN labels s ON s.section = 'admission_source' AND s.code = admission_source_id
LEFT JOIN @dim_patient p ON p.patient_id = f.patient_id
LEFT JOIN @diagnosis_categories ON category_name = primary_diagnosis_category
