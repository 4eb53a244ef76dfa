WITH factors AS (
    SELECT race, gender, age_group, payer_code, medical_specialty, admission_type_id,
        discharge_disposition_id, admission_source_id, primary_diagnosis_category, a1c_result,
        max_glucose_serum, medication_changed_flag, high_utilizer_flag, long_stay_flag,
        complex_case_flag,
        readmitted_30d_flag
    FROM @fct_encounter
), cells AS (
    SELECT factor, value, count(*) AS n, count(*) FILTER (readmitted_30d_flag = '1') AS k,
        n * sum(k) OVER (PARTITION BY factor) / sum(n) OVER (PARTITION BY factor) AS expected
    FROM (SELECT COLUMNS(*)::VARCHAR FROM factors)
    UNPIVOT INCLUDE NULLS (value FOR factor IN (COLUMNS(* EXCLUDE (readmitted_30d_flag))))
    GROUP BY factor, value
)
SELECT factor, count(n) AS levels,
    if(levels > 1 AND sum(k) > 0 AND sum(k) < sum(n),
        sum(pow(k - expected, 2) / nullif(expected, 0) + pow(k - expected, 2) / nullif(n - expected, 0)),
        NULL) AS chi_square,
    sqrt(chi_square / sum(n)) AS cramers_v
FROM (SELECT unnest([
    'race', 'gender', 'age_group', 'payer_code', 'medical_specialty', 'admission_type_id',
    'discharge_disposition_id', 'admission_source_id', 'primary_diagnosis_category', 'a1c_result',
    'max_glucose_serum', 'medication_changed_flag', 'high_utilizer_flag', 'long_stay_flag',
    'complex_case_flag'
]) AS factor) LEFT JOIN cells USING (factor)
GROUP BY factor
