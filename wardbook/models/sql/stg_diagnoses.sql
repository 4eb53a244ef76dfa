SELECT encounter_id, right(source, 1)::INT AS diagnosis_position, icd9_code,
    (source = 'diag_1')::INT AS is_primary_diagnosis_flag
FROM (SELECT encounter_id, diag_1, diag_2, diag_3 FROM @diabetic_data WHERE encounter_id IS NOT NULL)
UNPIVOT (icd9_code FOR source IN (diag_1, diag_2, diag_3))
