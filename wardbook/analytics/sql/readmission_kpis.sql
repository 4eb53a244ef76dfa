SELECT count(*) AS total_encounters, count(DISTINCT patient_id) AS total_patients,
    coalesce(sum(readmitted_30d_flag), 0)::BIGINT AS total_readmissions_30d,
    (round(10000 * sum(readmitted_30d_flag) / nullif(count(*), 0)) / 100)::DECIMAL(12, 2) AS readmission_rate_30d_pct,
    (round(10000 * sum(readmitted_any_flag) / nullif(count(*), 0)) / 100)::DECIMAL(12, 2) AS readmission_rate_any_pct,
    (round(10000 * sum(a1c_tested_flag) / nullif(count(*), 0)) / 100)::DECIMAL(12, 2) AS a1c_testing_rate_pct,
    (round(10000 * sum(medication_changed_flag) / nullif(count(*), 0)) / 100)::DECIMAL(12, 2) AS med_change_rate_pct,
    (round(10000 * sum(high_utilizer_flag) / nullif(count(*), 0)) / 100)::DECIMAL(12, 2) AS high_utilizer_pct,
    (round(10000 * sum(long_stay_flag) / nullif(count(*), 0)) / 100)::DECIMAL(12, 2) AS long_stay_pct,
    (round(10000 * sum(complex_case_flag) / nullif(count(*), 0)) / 100)::DECIMAL(12, 2) AS complex_case_pct,
    (round(100 * sum(length_of_stay_days) / nullif(count(length_of_stay_days), 0)) / 100)::DECIMAL(12, 2)
        AS avg_length_of_stay_days
FROM @fct_encounter
