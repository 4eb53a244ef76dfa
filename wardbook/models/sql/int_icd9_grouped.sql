SELECT d.*, code_type, icd9_integer, diagnosis_category FROM @stg_diagnoses d JOIN @diagnosis_codes USING (icd9_code)
