WITH fact AS @fct_encounter,
latest AS (
    SELECT patient_id, race, gender, age_bracket, age_midpoint, age_group, weight_bracket
    FROM fact
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY encounter_id DESC, race DESC NULLS LAST,
        gender DESC NULLS LAST, age_bracket DESC NULLS LAST, weight_bracket DESC NULLS LAST) = 1
), totals AS (
    SELECT patient_id, count(*) AS total_encounters,
        sum(readmitted_30d_flag)::BIGINT AS total_readmissions_30d,
        sum(readmitted_any_flag)::BIGINT AS total_readmissions_any,
        (round(10000 * total_readmissions_30d / nullif(count(*), 0)) / 100)::DECIMAL(12, 2) AS readmission_rate_30d_pct,
        (round(10000 * total_readmissions_any / nullif(count(*), 0)) / 100)::DECIMAL(12, 2) AS readmission_rate_any_pct,
        (round(100 * sum(length_of_stay_days) / nullif(count(length_of_stay_days), 0)) / 100)::DECIMAL(12, 2)
            AS avg_length_of_stay_days,
        (round(100 * sum(num_medications) / nullif(count(num_medications), 0)) / 100)::DECIMAL(12, 2)
            AS avg_num_medications,
        (round(100 * sum(num_lab_procedures) / nullif(count(num_lab_procedures), 0)) / 100)::DECIMAL(12, 2)
            AS avg_num_lab_procedures,
        max(num_inpatient_prior_year) AS max_inpatient_prior_year,
        (round(10000 * sum(a1c_tested_flag) / nullif(count(*), 0)) / 100)::DECIMAL(12, 2) AS a1c_testing_rate_pct,
        (round(10000 * sum(medication_changed_flag) / nullif(count(*), 0)) / 100)::DECIMAL(12, 2)
            AS med_change_rate_pct,
        max(high_utilizer_flag) AS ever_high_utilizer_flag, max(long_stay_flag) AS ever_long_stay_flag,
        max(complex_case_flag) AS ever_complex_case_flag,
        CASE WHEN count(*) > 10 THEN 'Very Frequent (10+)' WHEN count(*) > 5 THEN 'Frequent (6-10)'
            WHEN count(*) > 1 THEN 'Repeat (2-5)' ELSE 'Single-encounter' END AS patient_encounter_segment
    FROM fact
    GROUP BY patient_id
)
SELECT totals.patient_id, latest.* EXCLUDE (patient_id), totals.* EXCLUDE (patient_id)
FROM totals LEFT JOIN latest ON totals.patient_id = latest.patient_id
