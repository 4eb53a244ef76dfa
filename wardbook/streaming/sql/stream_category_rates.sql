SELECT * EXCLUDE (icd9_range, clinical_description, display_order) FROM @dim_diagnosis_category(current_stays)
